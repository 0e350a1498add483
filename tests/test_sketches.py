"""Tests for sketch-based estimates against exact counts."""

import pytest
from pyspark.sql import functions as F
from roomtide.plans import analytics, sql
from tests.builders import values
from tests.comparison import query_duckdb

READINGS_WITH_SENSOR_ID_SQL = f"SELECT *, timestamp::DATE AS day FROM ({sql.load_statement('all_readings')}) WHERE sensor_id IS NOT NULL"


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return one day of readings where two sensors send 1% and 0.4% of the rows, and all others send one row each."""
    sensor_number = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    return spark.range(200_000).select(
        F.lit("motion").alias("sensor_type"),
        sensor_number.cast("string").alias("sensor_id"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
    )


def test_active_sensor_estimates_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT DISTINCT sensor_type, day, count(*) OVER days, count(DISTINCT sensor_id) OVER days,
               count(DISTINCT sensor_id) OVER (PARTITION BY sensor_type ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
        FROM ({READINGS_WITH_SENSOR_ID_SQL})
        WINDOW days AS (PARTITION BY sensor_type, day)
        ORDER BY ALL
    """
    expected = [
        tuple(row.values())
        for row in query_duckdb(data_dir, exact_counts_sql).to_pylist()
    ]
    actual = values(analytics.approx_active_sensors(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05) for row in expected
    ]


def test_heavy_hitter_sensors_are_detected_within_error_bound(spark, data_dir):
    exact_counts_sql = f"""
        SELECT sensor_type, month, sensor_id, count(*) AS n, sum(n) OVER (PARTITION BY sensor_type, month)::BIGINT
        FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM ({READINGS_WITH_SENSOR_ID_SQL}))
        GROUP BY sensor_type, month, sensor_id
    """
    exact_counts = {
        row[:3]: row[3:]
        for row in (
            tuple(row.values())
            for row in query_duckdb(data_dir, exact_counts_sql).to_pylist()
        )
    }
    estimated_counts = {
        row[:3]: row[3:]
        for row in values(analytics.approx_chatty_sensors(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= set(estimated_counts)
    for key, (estimate, reported_total) in estimated_counts.items():
        count, total = exact_counts[key]
        assert reported_total == total
        assert abs(estimate - count) <= 0.005 * total <= count
