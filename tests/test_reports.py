"""Tests for trends, dashboard panels and ingest performance against hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest

from roomtide import HUMIDITY, MOTION
from roomtide.functions.times import trunc_month
from roomtide.operators import dashboard, resampling, trends
from tests.builders import after_noon, readings, make_registry, values

ROOMS = {"a": "hall", "b": "kitchen", "c": None}


def test_monthly_averages_over_ninety_days():
    start = datetime(2024, 12, 1, tzinfo=UTC)
    readings_df = readings(
        [("a", start + timedelta(days=day), 20 + day % 10) for day in range(90)]
    )
    monthly_df = trends.compute_average(readings_df, trunc_month().alias("month"))
    assert values(monthly_df, "reading_count", by="month") == [31, 31, 28]
    assert values(monthly_df, "avg_value", by="month") == pytest.approx(
        [24.354839, 24.387097, 24.785714]
    )


def test_latest_reading_is_selected_by_timestamp_then_id():
    readings_df = readings(
        [
            ("a", after_noon(5), 20),
            ("a", after_noon(5), 21),
            ("a", after_noon(0), 22, after_noon(60)),
            ("stranger", after_noon(0), 23),
        ]
    )
    latest_df = dashboard.latest_readings(readings_df, make_registry(**ROOMS))
    assert values(latest_df, "sensor_id", "value", "location") == [("a", 21, "hall")]


def test_boundary_value_falls_in_upper_band():
    humidity_by_sensor = {"a": 43.19, "b": 43.2, "c": 56.4, "d": 65, "e": 65.01}
    readings_df = readings(
        [
            (sensor_id, after_noon(0), value)
            for sensor_id, value in humidity_by_sensor.items()
        ],
        HUMIDITY,
    )
    gauges_df = dashboard.gauges(
        dashboard.latest_readings(
            readings_df, make_registry(**dict.fromkeys(humidity_by_sensor))
        )
    )
    assert values(gauges_df, "band", by="sensor_id") == [
        "low",
        "middle",
        "high",
        "high",
        "high",
    ]
    assert values(gauges_df.filter("over_threshold"), "sensor_id") == ["e"]


def test_activity_is_unweighted_mean_of_hourly_rates():
    motion_df = readings(
        [
            ("a", after_noon(0), True),
            *[("a", after_noon(60), False)] * 3,
            ("c", after_noon(0), True),
        ],
        MOTION,
    )
    summary_df = dashboard.activity_summary(
        dashboard.recent_trends(motion_df, make_registry(**ROOMS), after_noon(120))
    )
    assert values(summary_df) == [("hall", 50, 100, 0)]


def test_heatmap_has_one_column_per_observed_hour():
    motion_df = readings(
        [
            ("a", after_noon(hours=-3), True),
            ("b", after_noon(hours=-2), True),
            ("c", after_noon(0), True),
        ],
        MOTION,
    )
    matrix_df = dashboard.activity_matrix(
        dashboard.recent_trends(motion_df, make_registry(**ROOMS), after_noon(0))
    )
    assert matrix_df.columns == ["location", "09:00", "10:00"]
    assert values(matrix_df) == [("hall", 100, 0), ("kitchen", 0, 100)]


def test_gaps_up_to_one_day_are_interpolated():
    readings_df = readings(
        [
            ("a", after_noon(hours=0), 0),
            ("a", after_noon(hours=25), 25),
            ("a", after_noon(hours=51), 99),
        ]
    )
    assert values(resampling.fill_hourly_gaps(readings_df), "value") == pytest.approx(
        [*range(26), 99]
    )


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.99])
def test_smoothing_matches_ewma_recurrence_across_many_blocks(weight):
    temperatures = [15 + (i * i) % 16 for i in range(7000)]
    expected = temperatures[:1]
    for temperature in temperatures[1:]:
        expected.append(weight * temperature + (1 - weight) * expected[-1])
    smoothed_df = resampling.smooth(
        readings(
            [
                ("a", after_noon(i // 3), temperature)
                for i, temperature in enumerate(temperatures)
            ]
        ),
        weight,
    )
    assert values(smoothed_df, "smoothed", by="id") == pytest.approx(
        expected, rel=1e-11
    )
