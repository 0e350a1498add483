"""Test CLI argument parsing and the run, stream and unused commands. All payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from roomtide import cli, plans
from roomtide.streaming import live
from tests.builders import (
    NOON,
    after_noon,
    broker_messages,
    make_payload,
    make_registry,
    values,
)


def test_parses_timestamps_and_durations():
    assert cli.duration("1.5h") == timedelta(minutes=90)
    assert (
        cli.moment("2025-02-10T13:00+01:00") == cli.moment("2025-02-10 12:00") == NOON
    )
    assert abs(
        datetime.now(UTC) - timedelta(days=1) - cli.moment("now-1d")
    ) < timedelta(minutes=1)


def test_every_plan_has_help(capsys):
    for name in plans.catalog():
        with pytest.raises(SystemExit, match="0"):
            cli.main(["run", name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_invalid_option_exits_with_usage_error(small_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "window_stats", small_dir, "--length", "five"])
    assert "invalid duration value" in capsys.readouterr().err


def test_run_passes_options_to_plan_and_writes_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "alerts")
    limits = ["--temperature=-999.99,25.5", "--humidity=-999.99,999.99"]
    cli.main(["run", "threshold_alerts", small_dir, *limits, "--output", output])
    assert set(values(spark.read.parquet(output), "alert", "threshold")) == {
        ("temperature_high", 25.5)
    }


def test_all_reading_jobs_run_on_broker_feed(lake, tmp_path):
    lake.publish("sensors", make_registry(a="hall", m="hall"))
    motion_payload = make_payload("m", True, type="motion")
    for offset, minute in enumerate((0, 5, 600)):
        payloads = [
            make_payload("a", 31, timestamp=after_noon(minute)),
            *[motion_payload] * (minute == 0),
        ]
        batch_df = broker_messages(
            *payloads, first_offset=2 * offset, received_at=after_noon(minute)
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "feed"))
    options = ["--table", "broker_messages", "--lake-dir", lake.folder.path, "--once"]
    cli.main(
        [
            "stream",
            "fanout",
            *live.READING_JOBS,
            "--feed",
            str(tmp_path / "feed"),
            *options,
        ]
    )
    expected_counts = {
        "readings": 4,
        "latest_readings": 2,
        "window_metrics": 9,
        "location_activity": 4,
        "occupancy_sessions": 1,
        "occupied_heat": 2,
        "threshold_alerts": 3,
        "alerts/high_temperature": 1,
        "offline_alerts/open": 2,
    }
    assert {
        name: lake[name].read().count() for name in expected_counts
    } == expected_counts


def test_stream_job_rejects_incompatible_feed(lake, tmp_path):
    with pytest.raises(ValueError, match="fanout cannot run on a feed of raw_readings"):
        cli.main(
            [
                "stream",
                "fanout",
                "--feed",
                str(tmp_path),
                "--lake-dir",
                lake.folder.path,
            ]
        )


def test_unused_lists_superseded_directories(lake, capsys):
    for room in ("hall", "attic"):
        lake.publish("sensors", make_registry(a=room))
    cli.main(["unused", lake.folder.path, "sensors"])
    assert [
        "load=rewrite@00000000" in line for line in capsys.readouterr().out.splitlines()
    ] == [True]
