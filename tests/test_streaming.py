"""Micro-batch tests for the streaming jobs: when they emit output and how they recover from a stop or crash."""

import threading
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from roomtide import MOTION, Lake, plans
from roomtide.plans import sql, streams
from roomtide.session import BATCH_BYTES_PER_CORE
from roomtide.sources.table import Table
from roomtide.streaming import alerts, sustained, upserts, windows
from roomtide.streaming.feed import read_feed
from roomtide.streaming.runner import Stream, StreamingJob
from tests.builders import (
    after_noon,
    configured,
    make_df,
    make_payload,
    raw_readings,
    readings,
    make_registry,
    values,
)
from tests.comparison import assert_same_rows, query_duckdb

STREAM_PLANS = [
    name
    for name in plans.catalog()
    if name.startswith("stream_") and sql.has_statement(name)
]


def read_pending_state(lake: Lake, job_name: str) -> DataFrame:
    """Return all the state that a job persists between micro-batches."""
    assert not lake.folder.exists(f"checkpoints/{job_name}/state")
    (table_name,) = lake.folder.glob(f"pending/{job_name}/*")
    return lake[table_name].read()


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that append rows to a feed and run a new job instance until it has processed them."""

    def make_feeder(
        build_job: Callable[[DataFrame], StreamingJob],
    ) -> Callable[[DataFrame], None]:
        def process_batch(df: DataFrame) -> None:
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
            build_job(read_feed(spark, str(tmp_path / "feed"), df.schema)).drain()

        return process_batch

    return make_feeder


@pytest.fixture
def mishaps(monkeypatch):
    """Crash a job right after a table commit in each of its two replay phases, and interrupt it between them."""
    original_drain = StreamingJob.drain
    original_commit = Table._commit
    pending_failures = []
    drain_calls = []

    def commit_then_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if pending_failures:
            pending_failures.clear()
            raise OSError("The cluster went away")

    def drain_with_failures(job):
        drain_calls.append(job)
        pending_failures[:] = [True] * (len(drain_calls) in (1, 4))
        original_drain(job)
        if len(drain_calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(Table, "_commit", commit_then_fail)
    monkeypatch.setattr(StreamingJob, "drain", drain_with_failures)
    return drain_calls


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_plan_resumes_from_lake_after_crashes_and_interrupts(
    spark, awkward_dir, lake, mishaps, name
):
    run_plan = partial(
        plans.catalog()[name], spark, awkward_dir, lake_dir=lake.folder.path
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        for expected_error in (
            StreamingQueryException,
            InterruptedError,
            StreamingQueryException,
        ):
            with pytest.raises(expected_error):
                run_plan()
        for _ in range(2):
            assert_same_rows(
                run_plan(), query_duckdb(awkward_dir, sql.load_statement(name))
            )
    assert len(mishaps) == 5 + (name == "stream_message_resume")


@pytest.mark.parametrize(
    "name",
    ["stream_ingest_with_analytics", "stream_occupied_heat", "stream_offline_alerts"],
)
def test_draining_backlog_in_small_batches_gives_same_result(
    spark, awkward_dir, lake, name
):
    with configured(
        spark, {BATCH_BYTES_PER_CORE.key: 1, "spark.sql.shuffle.partitions": 2}
    ):
        result_df = plans.catalog()[name](spark, awkward_dir, lake_dir=lake.folder.path)
    assert len(lake.folder.glob("replays/*/checkpoints/*/commits/[0-9]*")) > 4
    assert_same_rows(result_df, query_duckdb(awkward_dir, sql.load_statement(name)))


def test_clock_skew_does_not_close_windows_of_other_sensors(lake, feeder):
    process_batch = feeder(
        lambda motion_df: windows.window_metrics_job(motion_df, lake)
    )
    process_batch(
        readings(
            [
                ("a", after_noon(1), True),
                ("fast", after_noon(days=9), True, after_noon(1)),
            ],
            MOTION,
        )
    )
    process_batch(
        readings(
            [
                ("a", after_noon(4), False, after_noon(14)),
                ("a", after_noon(3), False, after_noon(14)),
            ],
            MOTION,
        )
    )
    process_batch(readings([("a", after_noon(16), True)], MOTION))
    assert values(
        lake["window_metrics"].read(), "sensor_id", "window_start", "value"
    ) == [("a", after_noon(0), 50)]


def test_occupancy_session_continues_across_restart(lake, feeder):
    process_batch = feeder(
        lambda motion_df: windows.occupancy_sessions_job(
            motion_df, make_registry(m="hall"), lake
        )
    )
    for minute in (0, 30, 61, 200):
        process_batch(readings([("m", after_noon(minute), True)], MOTION))
    assert values(lake["occupancy_sessions"].read()) == [
        ("hall", after_noon(0), after_noon(30), 2),
        ("hall", after_noon(61), after_noon(61), 1),
    ]


def test_sustained_heat_alert_fires_while_ongoing_and_resolves_later(lake, feeder):
    process_batch = feeder(
        lambda readings_df: sustained.sustained_heat_job(readings_df, lake)
    )
    alert_table = lake["alerts/high_temperature"]
    process_batch(
        readings(
            [
                ("a", after_noon(0), 31),
                ("b", after_noon(0), 31),
                ("b", after_noon(5), 31),
                ("other", after_noon(11), 20),
            ]
        )
    )
    process_batch(
        readings(
            [
                ("a", after_noon(5), 32, after_noon(12)),
                ("b", after_noon(4), 29, after_noon(12)),
                ("a", after_noon(20), 33),
            ],
            first_id=10,
        )
    )
    assert values(alert_table.read(), "sensor_id", "state", "timestamp") == [
        ("a", "firing", after_noon(5))
    ]
    process_batch(
        readings(
            [("a", after_noon(30), 25), ("other", after_noon(60), 20)], first_id=20
        )
    )
    assert values(alert_table.read(), "state", "started_at", "value") == [
        ("firing", after_noon(0), 32),
        ("resolved", after_noon(0), 25),
    ]


@pytest.mark.parametrize("cut", [3, 5])
def test_future_dated_probe_does_not_finalise_other_components(lake, feeder, cut):
    process_batch = feeder(lambda probes_df: sustained.latency_job(probes_df, lake))
    latency_samples = [
        ("db", 0, 2.0),
        ("db", 3, 2.0),
        ("fast", 9999, 0.1),
        ("db", 1, 0.1),
        ("db", 6, 2.0),
        ("db", 60, 0.1),
    ]
    probe_rows = [
        (str(i), after_noon(minute), component, "latency_seconds", value, "ok")
        for i, (component, minute, value) in enumerate(latency_samples)
    ]
    for batch in (probe_rows[:cut], probe_rows[cut:]):
        process_batch(make_df("system_metrics", batch))
    alerts_df = lake["alerts/system_latency"].read()
    assert values(alerts_df, "state", "started_at", "timestamp") == [
        ("firing", after_noon(3), after_noon(6))
    ]


@pytest.mark.parametrize("motion_lags", [True, False])
def test_occupied_heat_triggers_regardless_of_arrival_order(lake, feeder, motion_lags):
    process_batch = feeder(
        lambda readings_df: alerts.occupied_heat_job(
            readings_df, make_registry(a="hall", m="hall"), lake
        )
    )
    temperature_df = readings(
        [
            ("a", after_noon(minute), 29, after_noon(9))
            for minute in (-1, 0, 10, 11, 300)
        ]
    )
    motion_df = readings(
        [
            ("m", after_noon(minute), minute == 0, after_noon(9))
            for minute in (0, 0, 300)
        ],
        MOTION,
    )
    for batch_df in (
        (temperature_df, motion_df) if motion_lags else (motion_df, temperature_df)
    ):
        process_batch(batch_df)
    process_batch(readings([("a", after_noon(400), 20)]))
    assert values(lake["occupied_heat"].read(), "timestamp") == [
        after_noon(0),
        after_noon(10),
    ]


def test_offline_alert_fires_before_sensor_reports_again(lake, feeder):
    process_batch = feeder(
        lambda readings_df: alerts.offline_alert_job(readings_df, lake)
    )
    process_batch(
        readings(
            [
                ("quiet", after_noon(0), 20),
                *[("steady", after_noon(hours=hour), 20) for hour in (0, 3, 4)],
            ]
        )
    )
    assert values(alerts.offline_alerts(lake)) == [
        ("quiet", after_noon(0), after_noon(hours=3), None)
    ]
    process_batch(
        readings(
            [("quiet", after_noon(hours=5), 20), ("steady", after_noon(hours=6), 20)]
        )
    )
    assert values(alerts.offline_alerts(lake)) == [
        ("quiet", after_noon(0), after_noon(hours=3), after_noon(hours=5))
    ]


def test_upsert_does_not_overwrite_newer_reading_with_older(lake, feeder):
    process_batch = feeder(
        lambda readings_df: upserts.latest_job(
            readings_df, make_registry(a="hall", b="hall"), lake
        )
    )
    process_batch(readings([("a", after_noon(5), 20), ("b", after_noon(5), 20)]))
    process_batch(
        readings(
            [("a", after_noon(0), 21, after_noon(9)), ("b", after_noon(9), 22)],
            first_id=3,
        )
    )
    assert values(lake["latest_readings"].read(), "sensor_id", "value") == [
        ("a", 20),
        ("b", 22),
    ]


def test_out_of_order_update_only_backdates_created_at(lake, feeder):
    process_batch = feeder(lambda updates_df: upserts.registry_job(updates_df, lake))
    process_batch(
        make_df(
            "sensor_updates",
            [
                (1, "a", "motion", "hall", after_noon(5)),
                (2, None, "motion", "hall", after_noon(5)),
            ],
        )
    )
    process_batch(
        make_df(
            "sensor_updates",
            [
                (3, "a", "motion", "attic", after_noon(0)),
                (2, None, "motion", "hall", after_noon(5)),
            ],
        )
    )
    assert values(lake["sensors"].read(), "location", "created_at", "updated_at") == [
        ("hall", after_noon(0), after_noon(5))
    ]
    assert values(lake["refused_updates"].read(), "update_id", "reason") == [
        (2, "missing_sensor_id")
    ]


def test_graceful_shutdown_finishes_current_batch(spark, lake, tmp_path):
    raw_df = raw_readings(make_payload())
    stop_event = threading.Event()
    raw_df.write.parquet(str(tmp_path / "feed"))

    def slow_sink(batch_df, load_id):
        stop_event.set()
        threading.Event().wait(1)
        lake["copy"].append(batch_df, load_id)

    stream = Stream(
        "copy", read_feed(spark, str(tmp_path / "feed"), raw_df.schema), lake, slow_sink
    )
    StreamingJob(stream).run_until(stop_event)
    assert not stream.query.isActive
    assert_same_rows(Lake(spark, lake.folder.path)["copy"].read(), raw_df)


def test_stream_failure_stops_other_streams(spark, lake, tmp_path):
    raw_df = raw_readings(make_payload())
    raw_df.write.parquet(str(tmp_path / "feed"))
    feed_df = read_feed(spark, str(tmp_path / "feed"), raw_df.schema)

    def failing_sink(batch_df, load_id):
        raise OSError("The disk is full")

    job = StreamingJob(
        Stream("sound", feed_df, lake, lake["copy"].append),
        Stream("broken", feed_df, lake, failing_sink),
    )
    with pytest.raises(StreamingQueryException, match="The disk is full"):
        job.run_until(threading.Event())
    assert not any(stream.query.isActive for stream in job.streams)


def test_offline_alert_state_retains_only_unfinalised_part_of_backlog(lake, feeder):
    process_batch = feeder(
        lambda readings_df: alerts.offline_alert_job(readings_df, lake)
    )
    process_batch(
        readings([("a", after_noon(hours=hour), 20) for hour in (*range(20), 30, 40)])
    )
    assert values(read_pending_state(lake, "offline_alerts"), "last_seen") == [
        after_noon(hours=30),
        after_noon(hours=40),
    ]
    process_batch(
        readings(
            [
                ("a", after_noon(-10, hours=40), 20, after_noon(hours=40)),
                ("a", after_noon(hours=41), 20),
            ]
        )
    )
    offline_periods = values(alerts.offline_alerts(lake), "last_seen", "back_at")
    assert offline_periods == [
        (after_noon(hours=19), after_noon(hours=30)),
        (after_noon(hours=30), after_noon(-10, hours=40)),
    ]


def test_window_metrics_state_retains_only_open_windows_of_backlog(lake, feeder):
    process_batch = feeder(
        lambda motion_df: windows.window_metrics_job(motion_df, lake)
    )
    process_batch(
        readings(
            [(None, after_noon(minute), True) for minute in (0, 20, 40, 60)], MOTION
        )
    )
    assert values(read_pending_state(lake, "window_metrics"), "window_start") == [
        after_noon(60)
    ]
    process_batch(
        readings([(None, after_noon(minute), False) for minute in (1, 61, 90)], MOTION)
    )
    motion_rates = values(lake["window_metrics"].read(), "window_start", "value")
    assert motion_rates == [
        (after_noon(0), 100),
        (after_noon(20), 100),
        (after_noon(40), 100),
        (after_noon(60), 50),
    ]


def test_occupied_heat_state_retains_only_latest_periods_of_backlog(lake, feeder):
    process_batch = feeder(
        lambda readings_df: alerts.occupied_heat_job(
            readings_df, make_registry(a="hall", m="hall"), lake
        )
    )
    process_batch(
        readings(
            [("m", after_noon(minute), minute < 80) for minute in (*range(63), 82)],
            MOTION,
        )
    )
    assert values(read_pending_state(lake, "occupied_heat"), "timestamp") == [
        after_noon(60),
        after_noon(62),
    ]
    process_batch(
        readings(
            [
                ("a", after_noon(72), 29, after_noon(82)),
                ("a", after_noon(72, microseconds=1), 29, after_noon(82)),
                ("a", after_noon(120), 20),
            ]
        )
    )
    assert values(lake["occupied_heat"].read(), "timestamp") == [after_noon(72)]
