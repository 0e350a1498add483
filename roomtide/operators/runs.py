"""Gaps-and-islands detection: find runs of consecutive readings per slice and merge them across slice boundaries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.operators.series import SlicedSeries
from roomtide.operators.slicing import SLICE_COLUMN


def find_runs(
    series: SlicedSeries,
    row_filter: Callable[[DataFrame], DataFrame],
    keep: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that pass ``row_filter`` and have equal ``by`` values.

    The series must have the columns ``timestamp``, ``id`` and ``value``. ``row_filter`` selects the rows that can be
    part of a run. It may add the ``by`` columns, and may return a row several times with different ``by``
    values, so that multiple conditions share one shuffle.

    Each run has ``started_at``, ``ended_at``, ``first_id``, ``row_count``, ``instants`` (distinct timestamps),
    ``min_value`` and ``max_value``. Only runs that satisfy ``keep`` are returned.
    """
    group_keys = [*series.keys, *by]
    numbered = series.sliced().withColumns(
        {
            "_row": F.row_number().over(series.window),
            "_ends_slice": F.lead("id").over(series.window).isNull(),
        }
    )
    runs = _find_runs_within_slices(row_filter(numbered), group_keys)
    if series.is_cut:
        runs = _merge_runs_across_slices(runs, group_keys, keep)
    stat_cols = [
        "started_at",
        "ended_at",
        "first_id",
        "row_count",
        "instants",
        "min_value",
        "max_value",
    ]
    return runs.filter(keep).select(*group_keys, *stat_cols)


def _find_runs_within_slices(
    filtered_df: DataFrame, group_keys: list[str]
) -> DataFrame:
    window = Window.partitionBy(*group_keys, SLICE_COLUMN).orderBy("_row")
    is_consecutive = F.lag("_row").over(window) == F.col("_row") - 1
    is_same_timestamp = F.lag("timestamp").over(window) == F.col("timestamp")
    flagged = filtered_df.withColumns(
        {
            # The number of preceding rows that were filtered out is constant within a run, so it identifies the run.
            "_outsiders": F.col("_row") - F.row_number().over(window),
            "_new_instant": ~is_true(is_consecutive & is_same_timestamp),
        }
    )
    return flagged.groupBy(*group_keys, SLICE_COLUMN, "_outsiders").agg(
        F.min("_row").alias("_first_row"),
        F.bool_or("_ends_slice").alias("_ends_slice"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.min_by("id", "_row").alias("first_id"),
        F.count("*").alias("row_count"),
        F.count_if("_new_instant").alias("instants"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _merge_runs_across_slices(
    partial_runs: DataFrame, group_keys: list[str], keep: Column
) -> DataFrame:
    """Merge runs that span slices. Only runs at a slice boundary go to one task; the rest stay partitioned by slice."""
    starts_slice = F.col("_first_row") == 1
    at_boundary = starts_slice | F.col("_ends_slice")
    window = Window.partitionBy(*group_keys, "_lane").orderBy(
        SLICE_COLUMN, "_first_row"
    )
    continues_run = is_true(
        starts_slice
        & F.lag("_ends_slice").over(window)
        & (F.lag(SLICE_COLUMN).over(window) == F.col(SLICE_COLUMN) - 1)
    )
    shares_timestamp = continues_run & (
        F.lag("ended_at").over(window) == F.col("started_at")
    )
    return (
        partial_runs.filter(at_boundary | keep)
        .withColumn("_lane", F.when(at_boundary, -1).otherwise(F.col(SLICE_COLUMN)))
        .withColumns(
            {
                "_opens": ~continues_run,
                "instants": F.col("instants") - shares_timestamp.cast("int"),
            }
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*group_keys, "_lane", "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min_by("first_id", SLICE_COLUMN).alias("first_id"),
            F.sum("row_count").alias("row_count"),
            F.sum("instants").alias("instants"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
