"""Tests for the exact statistics functions against rational arithmetic."""

import math
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from roomtide import MOTION
from roomtide.functions import stats
from roomtide.functions.text import format_size
from roomtide.operators import window_metrics
from tests.builders import after_noon, make_df, readings, values


def summary(value_counts: dict[int, int]) -> tuple[int, int, int, int]:
    """Return the count, sum and high/low parts of the sum of squares for a {value in cents: count} mapping."""
    squares_high, squares_low = (
        sum(divmod(cents**2, 2**17)[part] * n for cents, n in value_counts.items())
        for part in (0, 1)
    )
    return (
        sum(value_counts.values()),
        sum(cents * n for cents, n in value_counts.items()),
        squares_high,
        squares_low,
    )


def make_summaries(*groups: dict[int, int]):
    schema = ", ".join(f"{name} bigint" for name in ("group_no", *stats.SUM_COLUMNS))
    return make_df(
        schema,
        [
            (group_no, *summary(value_counts))
            for group_no, value_counts in enumerate(groups)
        ],
    )


def test_to_cents_is_exact_for_every_storable_value(spark):
    value = (F.col("id").cast("decimal(7,2)") / 100).cast("decimal(5,2)")
    assert (
        spark.range(-99_999, 100_000)
        .filter(stats.to_cents(value) != F.col("id"))
        .isEmpty()
    )


def test_window_statistics_of_five_readings():
    readings_df = readings(
        [
            ("a", after_noon(-minutes_ago), value)
            for minutes_ago, value in enumerate([20.5, 21.0, 22.5, 21.5, 20.0])
        ]
    )
    stats_df = window_metrics.window_stats(
        window_metrics.summarise_trailing_window(readings_df, after_noon(seconds=1))
    )
    actual = values(
        stats_df, "min_value", "max_value", "avg_value", "std_dev", "reading_count"
    )
    assert actual == [pytest.approx((20.0, 22.5, 21.1, 0.961769, 5))]


def test_window_includes_start_and_excludes_end():
    summary_df = window_metrics.summarise_trailing_window(
        readings([("a", after_noon(-5), 20), ("a", after_noon(0), 30)]), after_noon(0)
    )
    assert values(
        window_metrics.window_stats(summary_df), "avg_value", "std_dev", "reading_count"
    ) == [(20, 0, 1)]


def test_motion_rate_is_percentage_of_active_samples():
    motion_df = readings(
        [
            ("m", after_noon(0), True),
            ("m", after_noon(1), False),
            ("m", after_noon(2), False),
        ],
        MOTION,
    )
    metrics_df = window_metrics.to_metric_rows(
        window_metrics.summarise_tumbling_windows(motion_df)
    )
    assert values(metrics_df, "metric_name", "value") == [("motion_rate", 33.33)]


def test_metrics_round_half_away_from_zero():
    rng = Random(1)
    values_by_sensor = {
        str(i): [
            Decimal(base_cents + rng.randint(0, 3)) / 100
            for _ in range(rng.choice([2, 4]))
        ]
        for i, base_cents in enumerate(rng.choices([-99_999, -2, 2100, 99_990], k=200))
    }
    readings_df = readings(
        [
            (sensor_id, after_noon(0), value)
            for sensor_id, group in values_by_sensor.items()
            for value in group
        ]
    )
    metrics_df = window_metrics.to_metric_rows(
        window_metrics.summarise_tumbling_windows(readings_df)
    )
    for metric_name, stat_fn in {
        "temp_avg": statistics.mean,
        "temp_std": statistics.stdev,
    }.items():
        expected = {
            sensor_id: float(stat_fn(group).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for sensor_id, group in values_by_sensor.items()
        }
        assert (
            dict(
                values(
                    metrics_df.filter(F.col("metric_name") == metric_name),
                    "sensor_id",
                    "value",
                )
            )
            == expected
        )


def test_trillions_of_extreme_values_do_not_overflow_or_lose_precision():
    trillion = 10**12
    summaries_df = make_summaries(
        {99_999: 3 * trillion},
        {99_999: trillion, 99_998: trillion},
        {99_999: 15_000, -99_999: 15_000},
    )
    actual = values(
        summaries_df.withColumn("std", stats.std_dev()), "std", by="group_no"
    )
    assert actual == pytest.approx(
        [0, 0.005, 999.99 * math.sqrt(30_000 / 29_999)], rel=1e-12, abs=0
    )
    assert values(
        summaries_df.withColumn("far", stats.is_outlier(F.lit(0), 3)),
        "far",
        by="group_no",
    ) == [True, True, False]


@pytest.mark.parametrize("copies", [1, 10**7])
def test_value_at_exactly_three_std_devs_is_not_an_outlier(copies):
    # The mean is 900 and the sample standard deviation is exactly 0.07.
    baseline_df = make_summaries({89_993: copies, 90_000: 1, 90_007: copies})
    outlier_flags_df = baseline_df.select(
        *[
            stats.is_outlier(F.lit(90_000 + offset), 3)
            for offset in (-22, -21, 0, 21, 22)
        ]
    )
    assert list(outlier_flags_df.first()) == [True, False, False, False, True]


def test_round_half_even_tolerates_floating_point_error():
    exact_values = [
        Fraction(1015, 1000),
        Fraction(3125, 1000),
        Fraction(100, 3),
        Fraction(12_345_001, 1_000_000),
    ]
    rounded_df = make_df("x double", [(float(x),) for x in exact_values]).withColumn(
        "y", stats.round_half_even(F.col("x"))
    )
    assert values(rounded_df, "y") == sorted(float(round(x, 2)) for x in exact_values)


def test_format_size_uses_base_1024_units():
    expected = {
        1: "1 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        50 * 2**20: "50 MB",
        100 * 2**40: "100 TB",
    }
    sizes_df = make_df("size bigint", [(size,) for size in expected])
    assert dict(values(sizes_df.withColumn("text", format_size("size")))) == expected
