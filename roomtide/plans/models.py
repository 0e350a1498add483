"""Plans for model training and inference. Fitted models are persisted in the lake."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.learning import (
    faults,
    forecast,
    occupancy,
    patterns,
    profiles,
    room_anomalies,
)
from roomtide.model import CLIMATE, MOTION, TEMPERATURE
from roomtide.operators.registry import ACTIVE
from roomtide.operators.rooms import aggregate_room_hours
from roomtide.plans.context import REPORT_TIME, init_job_context
from roomtide.sources.dataset import Dataset

# By default, the last week of readings and the last few days of inspections are held out from training.
READINGS_SPLIT_TIME = datetime(2025, 2, 22, tzinfo=UTC)
INSPECTIONS_SPLIT_TIME = datetime(2025, 3, 8, tzinfo=UTC)


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = READINGS_SPLIT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Forecast each sensor's mean temperature one hour ahead, training on data before ``split_at``.

    Saves the model and reports its holdout error alongside a persistence (no-change) baseline.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return forecast.backtest(data.readings(TEMPERATURE), lake, split_at)


def current_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Forecast each reporting sensor's mean temperature for the current hour, using the saved model if available."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return forecast.forecast_current_hour(data.readings(TEMPERATURE), lake, as_of)


def predict_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = READINGS_SPLIT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Predict the occupancy probability per motion sensor and hour, training on data before ``split_at``.

    The predictions can be used to schedule heating. Saves the model and reports its holdout error alongside a
    constant baseline.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return occupancy.backtest(data.readings(MOTION), lake, split_at)


def current_hour_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Predict each motion sensor's occupancy probability for the current hour, using the saved model if available."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return occupancy.predict_current_hour(
        data.readings(MOTION), data["sensors"], lake, as_of
    )


def predict_sensor_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = INSPECTIONS_SPLIT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each inspection finds a fault, training on inspections before ``split_at``.

    Saves the model and reports its ranking performance on the holdout inspections.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return faults.backtest(
        data["sensor_inspections"], data.readings(*CLIMATE), lake, split_at
    )


def maintenance_priorities(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return each climate sensor's room, fault probability and symptoms, ordered by inspection priority.

    Active sensors that have never reported are listed first.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    scores = faults.score_fleet(
        data["sensor_inspections"], data.readings(*CLIMATE), data["sensors"], lake
    )
    active_never_reported = F.col("never_reported") & F.col("status").eqNullSafe(ACTIVE)
    return scores.orderBy(
        active_never_reported.desc(), F.desc("fault_score"), "sensor_id"
    )


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, *, groups: int = 4, lake_dir: str | None = None
) -> DataFrame:
    """Cluster temperature sensors by the shape of their daily profile.

    Rooms in the same cluster can share a heating schedule. Sensors far from their centroid are worth inspecting.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return profiles.cluster_profiles(data.readings(TEMPERATURE), lake, groups)


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score per room-hour from the room's joint distribution of temperature, humidity and motion.

    ``score`` is on a z-score scale, so values above 3 are rare. ``main_signal`` names the signal that deviated most.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    return room_anomalies.fit_and_score(
        aggregate_room_hours(data.readings(), data["sensors"]), lake
    )


def discover_event_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    within: timedelta = patterns.DEFAULT_MAX_GAP,
    min_occurrences: int = 5,
    min_rooms: int = 2,
) -> DataFrame:
    """Mine frequent sequences of motion, temperature and humidity changes across rooms as automation candidates.

    Each row is a rule: ``outcome`` follows ``condition`` by at most ``within``, with the given ``confidence``.
    Sequences of any length qualify if they occur at least ``min_occurrences`` times and in at least ``min_rooms``
    rooms. The most informative rules are listed first.
    """
    data = Dataset(spark, data_dir)
    return patterns.discover_patterns(
        data.readings(), data["sensors"], within, min_occurrences, min_rooms
    )
