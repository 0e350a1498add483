"""Tests that sliced window operations match the equivalent standard Spark window functions."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions.times import MINUTE, to_micros
from roomtide.operators.asof import asof_join
from roomtide.operators.runs import find_runs
from roomtide.operators.series import (
    SlicedSeries,
    series_aggregate,
    row_number,
    running_sum,
    with_trailing_sums,
)
from roomtide.operators.slicing import SLICE_COLUMN, SliceBoundaries
from roomtide.session import MIN_SLICE_ROWS
from tests.builders import after_noon, configured, make_df, values
from tests.comparison import assert_same_rows

SERIES_SCHEMA = "key string, timestamp timestamp, id bigint, value bigint"
SMALL_SLICE_CONF = {MIN_SLICE_ROWS.key: 50, "spark.sql.shuffle.partitions": 16}


def max_slice_size(sliced_df: DataFrame) -> int:
    return max(values(sliced_df.groupBy("key", SLICE_COLUMN).count(), "count"))


def ordered_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("timestamp", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows form one long series, and another third share one key and timestamp."""
    rng = Random(2)
    key_minute_pairs = [("long", rng.randint(0, 400)) for _ in range(600)] + [
        ("copies", 7)
    ] * 590
    key_minute_pairs += [
        (rng.choice(["copies", *"abcdefghijklmnopqrstuvwxyz"]), rng.randint(0, 20))
        for _ in range(600)
    ]
    rng.shuffle(key_minute_pairs)
    return make_df(
        SERIES_SCHEMA,
        [
            (key, after_noon(minute), row_id, rng.randint(0, 99))
            for row_id, (key, minute) in enumerate(key_minute_pairs)
        ],
    )


@pytest.fixture(scope="module", params=[50, 10**9], ids=["cut", "whole"])
def series(request, spark, rows):
    with configured(spark, {MIN_SLICE_ROWS.key: request.param}):
        sliced_series = SlicedSeries(rows, ["key"], ["timestamp", "id"])
    assert sliced_series.is_cut == (request.param == 50)
    return sliced_series


def test_skewed_series_is_split_into_small_slices(spark, rows):
    with configured(spark, SMALL_SLICE_CONF):
        assert (
            max_slice_size(SlicedSeries(rows, ["key"], ["timestamp", "id"]).sliced())
            < rows.count() / 10
        )


def test_previous_and_following_match_lag_and_lead(series, rows):
    assert_same_rows(
        series.with_previous(other="id"),
        rows.withColumn("other", F.lag("id").over(ordered_window())),
    )
    assert_same_rows(
        series.with_following(other="id"),
        rows.withColumn("other", F.lead("id").over(ordered_window())),
    )


def test_last_known_value_is_forward_filled_across_all_null_slices(series, rows):
    sparse_id = F.when(F.col("id") % 300 == 0, F.col("id"))
    expected_df = rows.withColumn(
        "known", F.last(sparse_id, ignorenulls=True).over(ordered_window())
    )
    assert_same_rows(series.with_last_known("known", sparse_id), expected_df)


def test_running_and_series_aggregates(series, rows):
    actual_df = series.annotate(
        position=row_number(),
        so_far=running_sum("value"),
        peak=series_aggregate(F.max, "id"),
    )
    expected_columns = {
        "position": F.count("*").over(ordered_window()),
        "so_far": F.sum("value").over(ordered_window()),
        "peak": F.max("id").over(Window.partitionBy("key")),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("weight", [0.01, 1 - 1e-12])
def test_smoothing_propagates_state_across_blocks_and_slices(series, rows, weight):
    smoothed_pdf = (
        series.with_smoothed("smoothed", F.col("value") + 1.0, weight)
        .orderBy("timestamp", "id")
        .toPandas()
    )
    values_by_key = (smoothed_pdf.value.astype(float) + 1).groupby(smoothed_pdf.key)
    expected = values_by_key.transform(
        lambda group: group.ewm(alpha=weight, adjust=False).mean()
    )
    assert list(smoothed_pdf.smoothed) == pytest.approx(list(expected), rel=1e-12)


def test_lookback_includes_rows_from_previous_block(series, rows):
    def add_rolling_sum(df, window):
        return df.withColumn("recent", F.sum("value").over(window.rowsBetween(-9, 0)))

    assert_same_rows(
        series.with_lookback(9, 25, add_rolling_sum),
        add_rolling_sum(rows, ordered_window()),
    )


@pytest.mark.parametrize("minutes", [3, 200])
@pytest.mark.parametrize("slice_rows", [50, 10**9])
def test_trailing_sums(spark, rows, slice_rows, minutes):
    duration = minutes * MINUTE
    trailing_window = (
        Window.partitionBy("key")
        .orderBy(F.unix_micros("timestamp"))
        .rangeBetween(-to_micros(duration), -1)
    )
    expected_df = rows.withColumn(
        "total", F.zeroifnull(F.sum("value").over(trailing_window))
    )
    with configured(spark, {MIN_SLICE_ROWS.key: slice_rows}):
        assert_same_rows(
            with_trailing_sums(rows, ["key"], duration, total=F.col("value")),
            expected_df,
        )


def test_trailing_sum_spreads_burst_across_slices(spark, rows):
    with configured(spark, SMALL_SLICE_CONF), patch.object(
        SliceBoundaries, "inherit", autospec=True, side_effect=SliceBoundaries.inherit
    ) as spy:
        with_trailing_sums(rows, ["key"], 1000 * MINUTE, total=F.col("value"))
    assert max_slice_size(spy.call_args.args[1]) < rows.count() / 5


@pytest.mark.parametrize("above", [-1, 1, 50])
def test_runs_are_merged_across_slice_boundaries(series, rows, above):
    is_in_run = F.col("value") > above
    actual_df = find_runs(
        series,
        lambda numbered_df: numbered_df.where(is_in_run),
        keep=F.col("row_count") > 1,
    )
    expected_df = (
        rows.withColumn("run", F.count_if(~is_in_run).over(ordered_window()))
        .where(is_in_run)
        .groupBy("key", "run")
        .agg(
            F.min_by("id", F.struct("timestamp", "id")).alias("first_id"),
            F.count("*").alias("row_count"),
            F.count_distinct("timestamp").alias("instants"),
        )
        .where(F.col("row_count") > 1)
        .drop("run")
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_asof_join_matches_latest_event_within_tolerance():
    left_df = make_df(
        SERIES_SCHEMA,
        [("a", after_noon(minute), minute, 0) for minute in (-1, 0, 10, 11)]
        + [("b", after_noon(0), 99, 0)],
    )
    events_df = make_df(
        SERIES_SCHEMA, [("a", after_noon(0), 500, 1), ("a", after_noon(0), 501, 2)]
    )
    joined_df = asof_join(left_df, events_df, "key", within=10 * MINUTE).withColumn(
        "found", F.col("match.value")
    )
    assert values(joined_df, "id", "found") == [
        (-1, None),
        (0, 2),
        (10, 2),
        (11, None),
        (99, None),
    ]
