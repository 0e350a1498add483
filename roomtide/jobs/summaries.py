"""Incrementally update the summary tables with new and late-arriving readings."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import join_null_safe
from roomtide.functions.times import (
    EPOCH,
    trunc_day,
    timestamp_lit,
    to_micros,
    format_datetime_month,
    to_utc,
)
from roomtide.operators import window_metrics
from roomtide.operators.sieve import BloomFilter
from roomtide.operators.trends import summarise
from roomtide.operators.window_metrics import (
    METRIC_COLUMNS,
    METRIC_KEY,
    WINDOW_DURATION,
)
from roomtide.schemas import SERIES_KEY
from roomtide.session import large_files, materialize
from roomtide.sources.lake import Lake, with_month
from roomtide.sources.table import Load

log = logging.getLogger(__name__)

# Sentinel earlier than any valid timestamp, in epoch microseconds.
_MIN_WATERMARK = -(2**62)


def to_metrics_table_rows(metrics_df: DataFrame) -> DataFrame:
    return with_month(metrics_df.select(*METRIC_COLUMNS), "window_start")


def read_window_metrics(lake: Lake) -> DataFrame:
    return lake["window_metrics"].read().select(*METRIC_COLUMNS)


def store_window_metrics(
    readings_df: DataFrame,
    lake: Lake,
    as_of: datetime,
    window_duration: timedelta = WINDOW_DURATION,
) -> None:
    """Idempotently append the metrics for the window ending at ``as_of``."""
    table = lake["window_metrics"]
    metrics_df = to_metrics_table_rows(
        window_metrics.to_metric_rows(
            window_metrics.summarise_trailing_window(
                readings_df, as_of, window_duration
            )
        )
    )
    existing_df = filter_to_window(
        table.create(metrics_df.schema).read(), as_of, window_duration
    )
    table.append(join_null_safe(metrics_df, existing_df, METRIC_KEY, "left_anti"))


def filter_to_window(
    metrics_df: DataFrame, as_of: datetime, window_duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Filter the metrics table to the window ending at ``as_of``."""
    window_start = as_of - window_duration
    return metrics_df.filter(
        (F.col("month") == format_datetime_month(window_start))
        & (F.col("window_start") == timestamp_lit(window_start))
        & (F.col("window_end") == timestamp_lit(as_of))
    )


def write_on_time_metrics(
    readings_df: DataFrame, lake: Lake, window_duration: timedelta = WINDOW_DURATION
) -> None:
    """Overwrite the metrics table using only on-time readings, matching what a live job would have written."""
    on_time_df = readings_df.filter(~window_metrics.is_late_for_window(window_duration))
    lake["window_metrics"].replace(
        to_metrics_table_rows(
            window_metrics.to_metric_rows(
                window_metrics.summarise_tumbling_windows(on_time_df, window_duration)
            )
        )
    )


def backfill_late_windows(
    readings_df: DataFrame, lake: Lake, window_duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Recompute the stored metrics for windows with late readings and return the corrections.

    Only month partitions with corrections are rewritten, and their unaffected windows are copied without a shuffle.
    ``readings_df`` must cover complete windows.
    """
    table = lake["window_metrics"]
    recomputed_df = materialize(
        with_month(
            window_metrics.recompute_late_window_metrics(readings_df, window_duration),
            "window_start",
        )
    )
    bloom_filter = BloomFilter(recomputed_df, ["sensor_id", "window_start"])
    existing_df = join_null_safe(
        bloom_filter.candidates(table.read(table.partitions_of(recomputed_df))),
        recomputed_df,
        METRIC_KEY,
        "left_semi",
    )
    comparison_df = join_null_safe(
        recomputed_df,
        existing_df.select(*METRIC_KEY, F.col("value").alias("old_value")),
        METRIC_KEY,
        "left",
    )
    corrections_df = materialize(
        comparison_df.filter(~F.col("old_value").eqNullSafe(F.col("value")))
    )
    if affected_partitions := table.partitions_of(corrections_df):
        snapshot = table.snapshot()
        metrics_df = table.read(affected_partitions, snapshot)
        unchanged_candidates_df = join_null_safe(
            bloom_filter.candidates(metrics_df), corrections_df, METRIC_KEY, "left_anti"
        )
        unchanged_df = bloom_filter.others(metrics_df).unionByName(
            unchanged_candidates_df
        )
        table.replace(
            unchanged_df.unionByName(corrections_df.select(*unchanged_df.columns)),
            affected_partitions,
            snapshot,
        )
    return corrections_df.select(
        "sensor_id",
        "metric_name",
        "window_start",
        "old_value",
        F.col("value").alias("new_value"),
        "late_count",
    )


def merge_incremental_loads(
    readings_df: DataFrame, lake: Lake, cutoffs: Sequence[datetime] = ()
) -> None:
    """Merge readings created since the last run into ``daily_rollup``, as one load per cutoff plus the remainder.

    The table tracks a ``created_at`` high watermark. Readings with a null ``created_at`` belong to the initial
    load. Readings that later appear behind the watermark are not merged, and a warning is logged.
    """

    def is_created_before(bound_us: int) -> Column:
        return F.col("created_at").isNull() | (
            F.col("created_at") < F.timestamp_micros(F.lit(bound_us))
        )

    table = lake["daily_rollup"]
    created_us = F.coalesce(F.unix_micros("created_at"), F.lit(_MIN_WATERMARK))
    last_load = table.snapshot().load
    watermark_us, load_number = (
        (int(last_load.writer), last_load.number) if last_load else (_MIN_WATERMARK, 0)
    )
    count_before_watermark, max_created_us = readings_df.agg(
        F.count_if(created_us < watermark_us), F.max(created_us)
    ).first()
    if (
        last_load
        and (
            backdated_count := count_before_watermark
            - (table.read().agg(F.sum("reading_count")).first()[0] or 0)
        )
        > 0
    ):
        log.warning(
            "%d readings are backdated to before the daily rollup's last load and are not in it",
            backdated_count,
        )
    end_us = max(
        watermark_us, watermark_us if max_created_us is None else max_created_us + 1
    )
    upper_bounds = [
        min(to_micros(to_utc(cutoff) - EPOCH), end_us) for cutoff in sorted(cutoffs)
    ] + [end_us]
    for bound_us in (
        sorted({bound_us for bound_us in upper_bounds if bound_us > watermark_us})
        if last_load
        else upper_bounds
    ):
        load_number += 1
        load_filter = is_created_before(bound_us) & (
            F.lit(True)
            if watermark_us == _MIN_WATERMARK
            else ~is_created_before(watermark_us)
        )
        merge_daily_load(
            readings_df.filter(load_filter), lake, Load(str(bound_us), load_number)
        )
        watermark_us = bound_us


def merge_daily_load(readings_df: DataFrame, lake: Lake, load_id: Load) -> None:
    """Merge one load of readings into ``daily_rollup``.

    The table stores mergeable sums, so earlier loads are never reprocessed. Only the affected day partitions
    are rewritten, and the load is skipped if its number is not greater than the last committed one.
    """
    summary_df = summarise(
        readings_df,
        *SERIES_KEY,
        trunc_day().alias("day"),
        last_load=F.lit(load_id.number),
    )
    table = lake["daily_rollup"].create(summary_df.schema)
    snapshot = table.snapshot()
    if snapshot.load and snapshot.load.number >= load_id.number:
        return
    daily_df = materialize(summary_df)
    affected_partitions = table.partitions_of(daily_df)
    merged_df = (
        table.read(affected_partitions, snapshot)
        .unionByName(daily_df)
        .groupBy(*SERIES_KEY, "day")
        .agg(*stats.merge_moment_aggregates(), F.max("last_load").alias("last_load"))
    )
    # Rebalance to avoid small files while still splitting a day with many sensors across several tasks.
    with large_files(lake.spark):
        table.replace(
            merged_df.hint("rebalance", "day"), affected_partitions, snapshot, load_id
        )


def daily_rollup(lake: Lake) -> DataFrame:
    """Return daily statistics for each sensor across all loads so far."""
    return (
        lake["daily_rollup"]
        .read()
        .select(
            *SERIES_KEY,
            "day",
            "reading_count",
            "min_value",
            "max_value",
            stats.mean().alias("avg_value"),
            stats.std_dev().alias("std_dev"),
            "last_load",
        )
    )
