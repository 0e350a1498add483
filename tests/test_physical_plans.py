"""Test physical plan properties that affect scalability, such as predicate pushdown, shuffles and join strategies."""

import re

import pytest
from pyspark.sql import DataFrame
from roomtide.plans import analytics, detection, models, monitoring, panels
from tests.builders import configured


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_time_and_sensor_filters_are_pushed_down(spark, small_dir, explain):
    plan = explain(analytics.daily_average(spark, small_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(timestamp",
            "LessThan(timestamp",
            "EqualTo(sensor_id",
        )
    )
    assert "created_at" not in re.search(r"ReadSchema: .*", plan)[0]


def test_alert_thresholds_are_pushed_down_per_table(spark, small_dir, explain):
    pushed_filters = re.findall(
        r"PushedFilters: .*", explain(detection.threshold_alerts(spark, small_dir))
    )
    assert [re.findall(r"\d+\.00", filters) for filters in pushed_filters] == [
        ["18.00", "28.00"],
        ["35.00", "65.00"],
    ]


@pytest.mark.parametrize("plan", [monitoring.quality_report])
def test_payload_is_parsed_once(spark, small_dir, explain, plan):
    assert explain(plan(spark, small_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "plan", [monitoring.performance_summary, detection.top_alert_locations]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, explain, plan):
    assert re.search(r"row_number\(\), \d+, Partial", explain(plan(spark, small_dir)))


def test_latest_readings_avoids_sort_aggregate(spark, small_dir, explain):
    assert "SortAggregate" not in explain(panels.latest_readings(spark, small_dir))


def test_location_history_is_joined_to_aggregates_not_raw_readings(
    spark, small_dir, explain
):
    assert "_readings.parquet" not in explain(
        detection.readings_by_past_location(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (models.current_hour_forecast, "temperature_readings"),
        (models.current_hour_occupancy, "motion_events"),
    ],
)
def test_current_hour_scoring_scans_history_once(
    spark, small_dir, explain, plan, table
):
    scans = re.findall(
        rf"{table}\.parquet.*\nPushedFilters: (.*)", explain(plan(spark, small_dir))
    )
    assert (
        len(
            [
                filters
                for filters in scans
                if "GreaterThanOrEqual(timestamp" not in filters
            ]
        )
        == 1
    )


def test_outlier_removal_passes_share_one_shuffle(spark, small_dir, explain):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                explain(detection.robust_baselines(spark, small_dir)),
            )
        )
        == 2
    )


@pytest.mark.parametrize("plan", [panels.latest_readings, panels.location_trends])
def test_large_registry_is_not_broadcast(spark, small_dir, explain, plan):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" not in explain(plan(spark, small_dir))


@pytest.mark.parametrize(
    "plan",
    [
        detection.room_climate_pairs,
        detection.rolling_anomalies,
        detection.rule_alerts,
        analytics.smoothed_readings,
        analytics.value_histogram,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_dir, explain, plan):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        explain(plan(spark, small_dir)),
    )
