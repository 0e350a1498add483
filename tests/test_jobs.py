"""Test the tables that batch jobs write to the lake, including idempotency on reruns."""

import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roomtide import MOTION, Dataset, Lake
from roomtide.jobs import summaries
from roomtide.jobs.registry import upsert_sensors
from roomtide.operators import window_metrics
from roomtide.operators.registry import build_location_history, refresh_last_reading
from roomtide.plans import monitoring, sql
from roomtide.sources.table import Load, Table
from tests.builders import (
    NOON,
    after_noon,
    get_input_files,
    make_df,
    readings,
    make_registry,
    values,
)
from tests.comparison import assert_same_rows


def list_partition_files(lake: Lake, table_name: str, *partition: str) -> list[str]:
    return get_input_files(lake[table_name].read([partition]))


def make_probes(*rows: tuple[str, datetime]):
    return make_df(
        "system_metrics",
        [
            (str(i), timestamp, name, "cpu", 1.0, "ok")
            for i, (name, timestamp) in enumerate(rows)
        ],
    )


def failing_sink(*_, **__):
    raise OSError("The cluster went away")


def test_upsert_updates_only_type_and_location(lake):
    sensors_df = make_df(
        "sensors",
        [
            (
                "a",
                "motion",
                "hall",
                "inactive",
                after_noon(1),
                after_noon(2),
                after_noon(3),
            )
        ],
    )
    update_rows = [
        (1, "a", "co2", None, after_noon(9)),
        (2, "a", "late", "attic", after_noon(8)),
        (3, "b", "motion", "hall", after_noon(9)),
    ]
    updates_df = make_df(
        "sensor_updates", [*update_rows, *[(4, "c", None, "hall", after_noon(9))] * 2]
    )
    expected = [
        ("a", "co2", None, "inactive", after_noon(1), after_noon(2), after_noon(10)),
        ("b", "motion", "hall", "active", None, after_noon(10), after_noon(10)),
    ]
    for _ in range(2):
        sensors_df = upsert_sensors(sensors_df, updates_df, lake, after_noon(10))
        assert values(sensors_df) == expected
        assert values(lake["refused_updates"].read(), "update_id", "reason") == [
            (4, "missing_type")
        ]


def test_last_reading_ignores_future_timestamps_and_never_decreases():
    sensors_df = make_df(
        "sensors",
        [(sensor_id, "t", None, None, after_noon(5), NOON, NOON) for sensor_id in "ab"],
    )
    readings_df = readings(
        [("a", after_noon(7), 20), ("a", after_noon(99), 20), ("b", after_noon(4), 20)]
    )
    refreshed_df = refresh_last_reading(sensors_df, readings_df, after_noon(10))
    assert values(refreshed_df, "last_reading", "updated_at", by="sensor_id") == [
        (after_noon(7), after_noon(10)),
        (after_noon(5), NOON),
    ]
    assert_same_rows(
        refresh_last_reading(refreshed_df, readings_df, after_noon(20)), refreshed_df
    )


def test_location_history_merges_consecutive_rows_with_same_location():
    update_rows = [
        (i, "a", "t", room, after_noon(i))
        for i, room in enumerate(["hall", None, None, "attic"])
    ]
    history_df = build_location_history(
        make_registry(a="hall"), make_df("sensor_updates", update_rows)
    )
    expected = [
        (1, "hall", None, after_noon(1)),
        (2, None, after_noon(1), after_noon(3)),
        (3, "attic", after_noon(3), None),
    ]
    assert (
        values(history_df, "version", "location", "valid_from", "valid_to") == expected
    )


def test_window_metrics_append_is_idempotent_and_preserves_earlier_windows(lake):
    motion_df = readings(
        [(None, after_noon(1), True), (None, after_noon(6), False)], MOTION
    )
    for minute in (5, 10, 10):
        summaries.store_window_metrics(motion_df, lake, after_noon(minute))
    assert values(summaries.read_window_metrics(lake), "window_end", "value") == [
        (after_noon(5), 100),
        (after_noon(10), 0),
    ]


def test_backfill_matches_full_recomputation(spark, awkward_dir, lake):
    readings_df = Dataset(spark, awkward_dir).readings()
    summaries.write_on_time_metrics(readings_df, lake)
    assert not summaries.backfill_late_windows(readings_df, lake).isEmpty()
    assert_same_rows(
        summaries.read_window_metrics(lake),
        window_metrics.to_metric_rows(
            window_metrics.summarise_tumbling_windows(readings_df)
        ),
    )
    files_before = summaries.read_window_metrics(lake).inputFiles()
    assert summaries.backfill_late_windows(readings_df, lake).isEmpty()
    assert summaries.read_window_metrics(lake).inputFiles() == files_before


def test_daily_merge_is_idempotent_and_rewrites_only_affected_partitions(lake):
    summaries.merge_daily_load(
        readings([(None, after_noon(days=-1), 10), (None, NOON, 20)]),
        lake,
        Load("feed", 1),
    )
    previous_day_files = list_partition_files(lake, "daily_rollup", "2025-02-09")
    for _ in range(2):
        summaries.merge_daily_load(readings([(None, NOON, 30)]), lake, Load("feed", 2))
    assert values(
        summaries.daily_rollup(lake), "reading_count", "avg_value", "last_load"
    ) == [(1, 10, 1), (2, 25, 2)]
    assert (
        list_partition_files(lake, "daily_rollup", "2025-02-09") == previous_day_files
    )


def test_health_reports_are_appended_and_logged(spark, small_dir, lake, caplog):
    with caplog.at_level(logging.INFO, "roomtide"):
        for minute in (0, 1):
            monitoring.monitoring_report(
                spark, small_dir, as_of=after_noon(minute), lake_dir=lake.folder.path
            )
    assert set(values(lake["pipeline_metrics"].read(), "timestamp")) == {
        after_noon(0),
        after_noon(1),
    }
    for section in (
        "performance: ",
        "quality/motion: ",
        "partition/motion_events_p2025_02: ",
    ):
        assert section in caplog.text
