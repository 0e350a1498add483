"""Tests for how much data is shuffled and sorted, and how that work is partitioned."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from roomtide import HUMIDITY, MOTION, session
from roomtide.jobs import summaries
from roomtide.operators import formulas, rooms
from roomtide.operators.sieve import BloomFilter
from roomtide.plans import analytics, detection, models, monitoring
from roomtide.sources.table import Table
from tests.builders import (
    after_noon,
    configured,
    make_df,
    readings,
    make_registry,
    values,
)


@pytest.fixture
def large(spark) -> SparkSession:
    """Return an isolated session that plans queries on small tables as if they were large."""
    isolated_session = spark.newSession()
    isolated_session.conf.set(session.INPUT_BYTES_PER_PARTITION.key, 4096)
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return isolated_session


@pytest.fixture
def narrowest_shuffle(large, small_dir, monkeypatch, capsys):
    """Return a function that finds the lowest partition count of any hash shuffle in a plan's writes and result."""
    original_write = type(large.range(0)).write

    def explain_and_write(df: DataFrame):
        df.explain()
        return original_write.fget(df)

    def get_min_shuffle_partitions(plan) -> int:
        plan(large, small_dir).explain()
        return min(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
                ),
            )
        )

    monkeypatch.setattr(type(large.range(0)), "write", property(explain_and_write))
    return get_min_shuffle_partitions


@pytest.fixture
def hall() -> tuple[DataFrame, DataFrame]:
    """Return readings and a registry for an unoccupied room with two thermometers that gets warmer and drier over an hour."""
    temperature_df = readings(
        [
            ("a", after_noon(), 20),
            ("b", after_noon(1), 22),
            ("a", after_noon(60), 22),
            ("b", after_noon(61), 26),
        ]
    )
    humidity_df = readings(
        [("h", after_noon(), 50), ("h", after_noon(60), 40)], HUMIDITY
    )
    motion_df = readings(
        [("m", after_noon(), False), ("m", after_noon(60), False)], MOTION
    )
    return temperature_df.unionByName(humidity_df).unionByName(
        motion_df
    ), make_registry(**dict.fromkeys("abhm", "hall"))


@pytest.fixture
def pools_before_shuffle(capsys):
    """Return a function that checks whether hourly sensor rows are partially aggregated by room before the shuffle."""

    def has_partial_aggregation(df: DataFrame) -> bool:
        df.explain()
        _, upstream_plan = re.split(
            r"Exchange hashpartitioning\(location#\d+, hour#", capsys.readouterr().out
        )
        return "keys=[location#" in upstream_plan

    return has_partial_aggregation


@pytest.fixture
def joined_rows(spark, monkeypatch) -> list[int]:
    """Record the left-side row count of each semi or anti join."""
    original_join = type(spark.range(0)).join
    row_counts = []

    def count_and_join(df, other, on=None, how=None):
        if how in ("left_semi", "left_anti"):
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(spark.range(0)), "join", count_and_join)
    return row_counts


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filter_has_no_false_negatives_and_drops_no_rows(spark, words):
    df = make_df(
        "name string, number bigint",
        [(name, number) for name in (None, "a", "a") for number in range(200)],
    )
    with configured(spark, {session.BLOOM_FILTER_WORDS.key: words}):
        bloom_filter = BloomFilter(df.filter("number < 20"), df.columns)
    assert bloom_filter.candidates(df).filter("number < 20").count() == 60
    assert values(
        bloom_filter.candidates(df).unionByName(bloom_filter.others(df))
    ) == values(df)


def test_backfill_joins_only_windows_with_late_data(lake, joined_rows):
    readings_df = readings(
        [
            *[(None, after_noon(5 * window_index), 20) for window_index in range(50)],
            (None, after_noon(1), 22, after_noon(6)),
        ]
    )
    summaries.write_on_time_metrics(readings_df, lake)
    assert values(summaries.backfill_late_windows(readings_df, lake), "new_value") == [
        1.41,
        21,
        22,
    ]
    assert joined_rows == [4, 4]
    assert summaries.read_window_metrics(lake).count() == 200


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(large):
    for input_bytes, expected_partitions in (
        (4096, 4),
        (40_960, 10),
        (409_600, 100),
        (4096, 100),
    ):
        session.tune_shuffle_partitions(large, input_bytes)
        assert session.get_shuffle_partitions(large) == expected_partitions
    large.conf.set(session.INITIAL_PARTITIONS_KEY, 7)
    session.tune_shuffle_partitions(large, 409_600)
    assert session.get_shuffle_partitions(large) == 7


def test_smoothing_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(analytics.smoothed_readings) > 8


def test_anomaly_scoring_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(models.learned_anomaly_scores) > 8


def test_table_write_uses_session_compression_codec(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    with configured(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        table.append(spark.range(1))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"gz"}


def test_heated_rooms_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(detection.heated_empty_rooms) > 8


def test_custom_metrics_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(analytics.custom_metrics) > 8


def test_aggregated_metrics_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(analytics.aggregated_metrics) > 8


def test_completeness_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(monitoring.reporting_completeness) > 8


def test_correlation_parallelism_scales_with_input(narrowest_shuffle):
    assert narrowest_shuffle(detection.climate_correlation) > 8


def test_anomaly_scoring_inputs_are_aggregated_after_shuffle(
    hall, pools_before_shuffle
):
    room_hours_df = rooms.aggregate_room_hours(*hall)
    assert values(room_hours_df, "temperature", "humidity", "motion") == [
        (21, 50, 0),
        (24, 40, 0),
    ]
    assert not pools_before_shuffle(room_hours_df)


def test_heated_rooms_are_aggregated_after_shuffle(hall, pools_before_shuffle):
    room_days_df = rooms.find_heated_empty_rooms(rooms.aggregate_room_hours(*hall))
    assert values(
        room_days_df, "empty_hours", "heated_empty_hours", "excess_degree_hours"
    ) == [(2, 1, 3)]
    assert not pools_before_shuffle(room_days_df)


def test_formula_inputs_are_aggregated_after_shuffle(hall, pools_before_shuffle):
    metrics_df = formulas.hourly_room_metrics(*hall)
    assert values(
        metrics_df, "temp_min", "temp_max", "humidity_avg", "motion_rate"
    ) == [(20, 22, 50, 0), (22, 26, 40, 0)]
    assert not pools_before_shuffle(metrics_df)


def test_correlation_inputs_are_aggregated_after_shuffle(hall, pools_before_shuffle):
    correlation_df = rooms.compute_climate_correlation(
        rooms.aggregate_room_hours(*hall), min_hours=2
    )
    assert values(correlation_df, "paired_hours", "avg_temperature", "correlation") == [
        (2, 22.5, pytest.approx(-1))
    ]
    assert not pools_before_shuffle(correlation_df)
