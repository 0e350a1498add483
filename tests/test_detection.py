"""Test alerts, sensor fault detection and room events against hand-computed results."""

from dataclasses import replace

import pytest

from roomtide import MOTION, TEMPERATURE
from roomtide.functions.times import MINUTE, to_micros
from roomtide.operators import alerts, anomalies, rooms
from tests.builders import after_noon, make_df, readings, make_registry, values

ROOMS = {"a": "hall", "m": "hall", "b": "kitchen"}


def test_value_equal_to_threshold_does_not_alert():
    readings_df = readings(
        [("a", after_noon(0), value) for value in (17.99, 18, 28, 28.01)]
    )
    actual = values(alerts.threshold_alerts(readings_df), "value", "alert", "threshold")
    assert actual == [(17.99, "temperature_low", 18), (28.01, "temperature_high", 28)]


def test_alert_limits_are_configurable():
    sensor_types = [replace(TEMPERATURE, alert_limits=(10, 14.5))]
    assert values(
        alerts.threshold_alerts(
            readings([("a", after_noon(0), 12), ("a", after_noon(0), 15)]), sensor_types
        ),
        "value",
    ) == [15]


def test_alert_episode_ends_on_normal_reading_but_not_on_data_gap():
    hot_rows = [
        (sensor, after_noon(minute), 31) for sensor in "ab" for minute in (0, 3, 5)
    ]
    readings_df = readings(
        [
            *hot_rows,
            ("b", after_noon(4), 29),
            ("c", after_noon(0), 31),
            ("c", after_noon(days=2), 32),
        ]
    )
    episodes_df = alerts.builtin_rule_alerts(readings_df, make_df("system_metrics", []))
    assert values(episodes_df, "subject", "ended_at", "sample_count") == [
        ("a", after_noon(5), 3),
        ("c", after_noon(days=2), 2),
    ]


def test_reading_duration_is_capped_and_split_at_midnight():
    readings_df = readings(
        [("a", after_noon(hours=11.5), 29), ("a", after_noon(hours=20), 17)]
    )
    daily_durations = values(
        alerts.time_outside_limits(readings_df),
        "covered_us",
        "above_us",
        "below_us",
        by="day",
    )
    assert [
        [duration_us / to_micros(MINUTE) for duration_us in day]
        for day in daily_durations
    ] == [[30, 30, 0], [90, 30, 60]]


def test_rolling_anomalies_use_preceding_day_as_baseline():
    baseline_rows = [
        ("a", after_noon(hours=-24 + hour), 20 + hour % 2) for hour in range(12)
    ]
    readings_df = readings(
        [
            *baseline_rows,
            ("a", after_noon(0), 25),
            ("a", after_noon(0), 26),
            ("a", after_noon(days=3), 99),
        ]
    )
    actual = values(
        anomalies.rolling_anomalies(readings_df),
        "value",
        "baseline_count",
        "baseline_avg",
    )
    assert actual == [(25, 12, 20.5), (26, 12, 20.5)]


def test_masked_outlier_is_removed_in_later_pass():
    readings_df = readings(
        [("a", after_noon(0), value) for value in [20, 21] * 20 + [40, 999]]
    )
    actual = values(
        anomalies.robust_baselines(readings_df),
        "reading_count",
        "kept_count",
        "rounds",
        "baseline",
    )
    assert actual == [(42, 40, 2, 20.5)]


def test_duplicate_readings_do_not_create_stuck_period():
    stuck_rows = [("a", after_noon(12 * step), 20) for step in range(6)]
    duplicate_rows = [("b", after_noon(minute), 20) for minute in (0, 0, 0, 60, 60, 60)]
    assert values(
        anomalies.find_stuck_periods(readings(stuck_rows + duplicate_rows)),
        "sensor_id",
        "reading_count",
    ) == [("a", 6)]


def test_drift_is_regression_slope_of_daily_means():
    readings_df = readings(
        [("a", after_noon(days=day), 20 + day / 10) for day in (0, 1, 2, 5, 9)]
        + [("a", after_noon(0), 999)]
    )
    assert values(
        anomalies.sensor_drift(readings_df), "slope_per_day", "fitted_last"
    ) == [pytest.approx((0.1, 20.9))]


def test_temperature_drop_requires_prior_motion_in_same_room():
    readings_df = readings(
        [
            (sensor, after_noon(minute), value)
            for sensor in "ab"
            for minute, value in ((0, 22), (10, 20.5))
        ]
    )
    motion_df = readings(
        [
            ("m", after_noon(0), True),
            ("m", after_noon(9), False),
            ("m", after_noon(11), True),
        ],
        MOTION,
    )
    drops_df = rooms.find_drops_after_motion(
        readings_df, motion_df, make_registry(**ROOMS)
    )
    assert values(drops_df, "sensor_id", "motion_at") == [("a", after_noon(0))]


def test_missing_motion_data_does_not_mark_room_empty():
    temperature_df = readings([("a", after_noon(hours=hour), 23) for hour in range(3)])
    motion_df = readings(
        [("m", after_noon(hours=0), False), ("m", after_noon(hours=1), True)], MOTION
    )
    daily_df = rooms.find_heated_empty_rooms(
        rooms.aggregate_room_hours(
            temperature_df.unionByName(motion_df), make_registry(**ROOMS)
        )
    )
    assert values(
        daily_df, "observed_hours", "heated_empty_hours", "excess_degree_hours"
    ) == [(2, 1, 2)]
