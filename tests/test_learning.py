"""Test the predictive models for holdout performance and data leakage."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide import CLIMATE, MOTION, Dataset
from roomtide.functions.times import HOUR, MINUTE, timestamp_lit
from roomtide.learning import faults, forecast, occupancy
from roomtide.operators.selection import drop_null_sensor_ids, filter_time_range
from roomtide.plans import models
from tests import planted
from tests.builders import after_noon, make_df, readings, values
from tests.comparison import assert_same_rows

SAMPLE_HOUR = datetime(2025, 2, 24, 9, tzinfo=UTC)


@pytest.fixture(params=["fleet_dir", "planted_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reported_metrics(lake) -> tuple[float, float]:
    (metrics,) = values(
        lake["model_reports"].read().filter("saved"), "model_value", "baseline_value"
    )
    return metrics


def get_sensors_matching_backtest(live_df, backtest_df) -> list[str]:
    """Assert that live and backtest predictions match at SAMPLE_HOUR and return the sensor IDs compared.

    Live predictions use no readings from the target hour or later, so a backtest that leaked them would differ.
    """
    sample_df = backtest_df.filter(F.col("hour") == timestamp_lit(SAMPLE_HOUR)).select(
        *live_df.columns
    )
    assert_same_rows(live_df.join(sample_df, "sensor_id", "left_semi"), sample_df)
    return values(sample_df, "sensor_id")


def test_forecast_beats_naive_baseline_and_saved_model_matches_backtest(
    spark, data_dir, lake
):
    forecasts_df = models.forecast_temperature(
        spark, data_dir, lake_dir=lake.folder.path
    )
    actual, previous, predicted = np.array(
        values(forecasts_df, "actual", "previous", "predicted")
    ).T
    rmses = [
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, previous)
    ]
    assert rmses[0] < 0.95 * rmses[1]
    assert get_reported_metrics(lake) == pytest.approx(rmses)
    live_df = models.current_hour_forecast(
        spark, data_dir, as_of=SAMPLE_HOUR + MINUTE, lake_dir=lake.folder.path
    )
    assert len(get_sensors_matching_backtest(live_df, forecasts_df)) > 20


def test_forecast_falls_back_to_previous_hour_without_training_data(lake):
    readings_df = readings(
        [
            ("a", after_noon(0), 20),
            ("a", after_noon(1), 99),
            ("a", after_noon(60), 22),
            ("a", after_noon(61), 23),
            ("a", after_noon(180), 24),
        ]
    )
    assert values(forecast.backtest(readings_df, lake, after_noon(0))) == [
        ("a", after_noon(60), 22.5, 20, 20)
    ]


def test_occupancy_beats_base_rate_and_saved_model_matches_backtest(
    spark, data_dir, lake
):
    predictions_df = models.predict_occupancy(
        spark, data_dir, lake_dir=lake.folder.path
    )
    occupied, probability = np.array(
        values(predictions_df, "occupied", "probability")
    ).T
    brier_score, baseline_score = get_reported_metrics(lake)
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - occupied) ** 2) == pytest.approx(brier_score)
    assert brier_score <= 0.9 * baseline_score
    live_df = models.current_hour_occupancy(
        spark, data_dir, as_of=SAMPLE_HOUR + MINUTE, lake_dir=lake.folder.path
    )
    sample_events_df = drop_null_sensor_ids(
        filter_time_range(
            Dataset(spark, data_dir).readings(MOTION), SAMPLE_HOUR, SAMPLE_HOUR + HOUR
        )
    )
    assert (
        get_sensors_matching_backtest(live_df, predictions_df)
        == values(sample_events_df.select("sensor_id").distinct())
        != []
    )


def test_sensors_without_readings_are_scored_and_models_are_saved(
    spark, fleet_dir, lake
):
    sensors_df = Dataset(spark, fleet_dir)["sensors"]
    for plan, sensor_types in (
        (models.current_hour_occupancy, [MOTION]),
        (models.maintenance_priorities, CLIMATE),
    ):
        registered_df = sensors_df.filter(
            F.col("type").isin([sensor_type.name for sensor_type in sensor_types])
        )
        assert registered_df.join(
            plan(spark, fleet_dir, lake_dir=lake.folder.path), "sensor_id", "left_anti"
        ).isEmpty()
    assert values(lake["model_reports"].read().filter("saved"), "model") == [
        occupancy.MODEL,
        faults.MODEL_NAME,
    ]


def test_occupancy_features_do_not_leak_target_hour_or_later_events(spark, planted_dir):
    def build_sample_examples(events_df):
        return occupancy.build_examples(
            occupancy.aggregate_sensor_hours(events_df)
        ).filter(F.col("hour") == timestamp_lit(SAMPLE_HOUR))

    motion_df = Dataset(spark, planted_dir).readings(MOTION)
    flipped_df = filter_time_range(
        motion_df, SAMPLE_HOUR, SAMPLE_HOUR + HOUR
    ).withColumn("detected", ~F.col("detected"))
    altered_df = (
        filter_time_range(motion_df, end=SAMPLE_HOUR)
        .unionByName(flipped_df)
        .unionByName(flipped_df)
    )
    assert not build_sample_examples(motion_df).isEmpty()
    assert_same_rows(
        build_sample_examples(motion_df).drop("occupied"),
        build_sample_examples(altered_df).drop("occupied"),
    )


def test_faulty_sensors_score_higher_and_saved_model_matches_backtest(
    spark, data_dir, lake
):
    scores_df = models.predict_sensor_faults(spark, data_dir, lake_dir=lake.folder.path)
    faulty_scores, healthy_scores = (
        np.array(values(scores_df.filter(condition), "fault_score"))
        for condition in ("faulty", "NOT faulty")
    )
    auc = np.mean(np.sign(faulty_scores[:, None] - healthy_scores) + 1) / 2
    assert auc >= 0.8
    assert get_reported_metrics(lake) == pytest.approx((auc, 0.5))

    priorities_df = models.maintenance_priorities(
        spark, data_dir, lake_dir=lake.folder.path
    )
    live_scores, backtest_scores = (
        dict(values(df, "sensor_id", "fault_score"))
        for df in (priorities_df, scores_df)
    )
    common_sensors = live_scores.keys() & backtest_scores.keys()
    assert len(common_sensors) > 0.9 * len(backtest_scores) > 10
    assert all(
        live_scores[sensor] == pytest.approx(backtest_scores[sensor])
        for sensor in common_sensors
    )


def test_stuck_sensors_rank_highest_for_maintenance(spark, planted_dir):
    stuck_sensors = {f"h{room}" for room in planted.ROOMS if planted.is_faulty(room)}
    ranking = [
        row.sensor_id
        for row in models.maintenance_priorities(spark, planted_dir).collect()
    ]
    assert set(ranking[: len(stuck_sensors)]) == stuck_sensors
    assert len(ranking) == 2 * len(planted.ROOMS)


def test_fault_scores_do_not_depend_on_holdout_labels(spark, awkward_dir, lake):
    dataset = Dataset(spark, awkward_dir)
    split_time = models.INSPECTIONS_SPLIT_TIME
    inspections_df = dataset["sensor_inspections"]
    masked_df = inspections_df.withColumn(
        "faulty",
        F.when(F.col("inspected_at") < timestamp_lit(split_time), F.col("faulty")),
    )
    scores_df, masked_scores_df = (
        faults.backtest(df, dataset.readings(*CLIMATE), lake, split_time)
        for df in (inspections_df, masked_df)
    )
    assert_same_rows(scores_df.drop("faulty"), masked_scores_df.drop("faulty"))


def test_inspection_features_use_only_earlier_readings():
    history_df = faults.build_health_history(
        readings([("a", after_noon(0), 20), ("a", after_noon(hours=5), 999)])
    )
    inspections = [
        (1, "a", after_noon(hours=5), None),
        (2, "a", after_noon(hours=9), None),
        (3, "b", after_noon(0), None),
        (4, None, after_noon(0), None),
    ]
    features_df = faults.examples(
        make_df("sensor_inspections", inspections), history_df
    ).select("inspection_id", "symptoms.*")
    assert values(features_df, "inspection_id", "code_share") == [
        (1, 0),
        (2, 0.5),
        (3, None),
    ]
