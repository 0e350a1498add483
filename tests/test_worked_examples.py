"""Tests for reports on a small synthetic dataset for one house, against hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from roomtide import HUMIDITY
from roomtide.operators import rooms
from roomtide.plans import analytics
from tests.awkward import write_tables
from tests.builders import make_payload, readings, make_registry, values

A = "temp_sensor_1000"
TEMP = "temperature"
FRIDAY = date(2025, 2, 28)


def after_report_noon(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from noon UTC on the default reporting date."""
    return datetime(2025, 2, 28, 12, tzinfo=UTC) + timedelta(
        minutes=minutes, **timedelta_kwargs
    )


EXAMPLE_TABLES = {
    "sensors": [
        (
            sensor_id,
            sensor_type,
            None if sensor_id == "quiet" else "hall",
            "active",
            None,
            None,
            None,
        )
        for sensor_id, sensor_type in (
            (A, TEMP),
            ("b", TEMP),
            ("quiet", TEMP),
            ("h", "humidity"),
            ("m", "motion"),
        )
    ],
    "sensor_updates": [(1, A, TEMP, "attic", after_report_noon(15))],
    "temperature_readings": [
        (1, A, Decimal(20), after_report_noon(0), after_report_noon(0)),
        (2, A, Decimal(31), after_report_noon(10), after_report_noon(10, seconds=2)),
        (3, A, Decimal(33), after_report_noon(40), after_report_noon(50)),
        (4, "b", Decimal(22), after_report_noon(5), None),
    ],
    "humidity_readings": [
        (1, "h", Decimal(50), after_report_noon(0), after_report_noon(0))
    ],
    "motion_events": [
        *[
            (days, "m", False, after_report_noon(days=-days), None)
            for days in range(2, 7)
        ],
        (7, "m", True, after_report_noon(0), None),
        (8, "m", False, after_report_noon(30), None),
    ],
    "batch_log": [
        (1, 1, after_report_noon(0), 10, 2.0, 3),
        (2, 1, after_report_noon(seconds=9), 20, 1.0, 0),
    ],
    "system_metrics": [
        (str(minute), after_report_noon(minute), "db", "latency_seconds", value, status)
        for minute, value, status in (
            (0, 2.0, "degraded"),
            (2, 3.0, "failing"),
            (4, 1.0, "ok"),
        )
    ],
    "alert_rules": [
        (1, "hot", TEMP, ">", Decimal(30), 1800),
        (2, "longer", TEMP, ">", Decimal(30), 1801),
    ],
    "raw_readings": [
        (1, 1, after_report_noon(0), make_payload(A)),
        (2, 1, after_report_noon(1), make_payload(A, 99)),
        (3, 2, after_report_noon(2), None),
    ],
    "broker_messages": [
        (
            offset,
            "temperature_data",
            0,
            after_report_noon(offset),
            make_payload(sensor_id).encode(),
        )
        for offset, sensor_id in ((0, " B"), (0, " B"), (1, "h"))
    ],
}


@pytest.fixture(scope="module")
def house_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("house"), EXAMPLE_TABLES)


def test_correlation_is_minus_one_when_humidity_falls_as_temperature_rises():
    temperature_df = readings(
        [("a", after_report_noon(hours=hour), 16 + hour) for hour in range(12)]
    )
    humidity_df = readings(
        [("h", after_report_noon(hours=hour), 60 - 2 * hour) for hour in range(12)],
        HUMIDITY,
    )
    room_hours_df = rooms.aggregate_room_hours(
        temperature_df.unionByName(humidity_df), make_registry(a="hall", h="hall")
    )
    assert values(rooms.compute_climate_correlation(room_hours_df)) == [
        ("hall", 12, 21.5, 49, pytest.approx(-1))
    ]


def test_invalid_formulas_are_logged_and_do_not_affect_valid_ones(
    spark, house_dir, caplog
):
    definitions = "good = -temp_min ** 2 / 4; zero = 1 / (temp_min - 20); call = exit(); broken = (; stale = co2_avg"
    assert values(
        analytics.custom_metrics(spark, house_dir, definitions=definitions)
    ) == [("hall", after_report_noon(), "good", -100)]
    assert all(
        f"metric {name} is skipped" in caplog.text
        for name in ("call", "broken", "stale")
    )
    assert analytics.custom_metrics(spark, house_dir, definitions="").isEmpty()
