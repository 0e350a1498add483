"""Plans for alerting, sensor fault detection and room-level analysis."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.times import DAY
from roomtide.jobs.reporting import report_unusable_rules
from roomtide.model import CLIMATE, HUMIDITY, MOTION, TEMPERATURE, Limits
from roomtide.operators import alerts, anomalies, rooms
from roomtide.plans.context import REPORT_TIME, init_job_context
from roomtide.sources.dataset import Dataset


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    temperature: Limits = TEMPERATURE.alert_limits,
    humidity: Limits = HUMIDITY.alert_limits,
) -> DataFrame:
    """Return climate readings below their low threshold or above their high threshold.

    A value equal to a threshold does not trigger an alert.
    """
    kinds = (
        replace(TEMPERATURE, alert_limits=temperature),
        replace(HUMIDITY, alert_limits=humidity),
    )
    return alerts.threshold_alerts(Dataset(spark, data_dir).readings(*kinds), kinds)


def top_alert_locations(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` locations by number of threshold breaches, per week and sensor type.

    Use this to prioritise rooms for heating or ventilation maintenance.
    """
    data = Dataset(spark, data_dir)
    return alerts.top_alert_locations(data.readings(*CLIMATE), data["sensors"], top)


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of temperature above 30 for five minutes or latency above one second for two minutes.

    The minimum duration suppresses alerts on isolated spikes. A single sample within the threshold ends an episode;
    a gap in the data does not.
    """
    data = Dataset(spark, data_dir)
    return alerts.builtin_rule_alerts(
        data.readings(TEMPERATURE), data["system_metrics"]
    )


def rule_alerts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find alert episodes for user-defined rules. Invalid rules are reported and skipped.

    A rule specifies a sensor type, threshold, direction (above or below) and duration. New rules need no code changes.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    report_unusable_rules(data["alert_rules"], lake)
    return alerts.rule_alerts(data.readings(*CLIMATE), data["alert_rules"])


def time_outside_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each sensor spent above and below its thresholds per day.

    Sensors report more often during events, so counting samples would overstate breaches. Each value is carried
    forward until the next reading, for at most one hour.
    """
    return alerts.time_outside_limits(Dataset(spark, data_dir).readings(*CLIMATE))


def rolling_anomalies(
    spark: SparkSession, data_dir: str, *, span: timedelta = DAY
) -> DataFrame:
    """Find readings more than three standard deviations from the sensor's rolling baseline.

    The baseline covers the preceding ``span`` (24 hours by default), so later readings never change a result. This
    detects per-sensor anomalies even well within the static thresholds.
    """
    return anomalies.rolling_anomalies(
        Dataset(spark, data_dir).readings(*CLIMATE), span
    )


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each climate sensor's baseline level and spread, excluding outliers.

    A single error code would otherwise dominate the spread. Outliers are removed iteratively because large ones
    mask smaller ones.
    """
    return anomalies.robust_baselines(Dataset(spark, data_dir).readings(*CLIMATE))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one hour in which a sensor reported a constant value.

    Real room conditions fluctuate, so a constant value indicates a stuck sensor.
    """
    return anomalies.find_stuck_periods(Dataset(spark, data_dir).readings(*CLIMATE))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each climate sensor's long-term drift per day.

    A steady slope over several weeks suggests that the sensor needs calibration. Error codes are excluded, and days
    are weighted equally.
    """
    return anomalies.sensor_drift(Dataset(spark, data_dir).readings(*CLIMATE))


def sensor_peer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each climate sensor's offset from same-type sensors in its room to find calibration candidates."""
    data = Dataset(spark, data_dir)
    return rooms.compute_peer_offsets(data.readings(*CLIMATE), data["sensors"])


def unexpected_motion(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Find motion in the last ``span`` at locations and hours that are normally inactive.

    This may indicate an intruder. Rooms with insufficient history for that hour are not flagged.
    """
    data = Dataset(spark, data_dir)
    return rooms.find_unexpected_motion(
        data.readings(MOTION), data["sensors"], as_of - span
    )


def motion_then_temperature_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharp temperature drops shortly after motion in the same room, such as when a window is opened."""
    data = Dataset(spark, data_dir)
    return rooms.find_drops_after_motion(
        data.readings(TEMPERATURE), data.readings(MOTION), data["sensors"]
    )


def heated_empty_rooms(
    spark: SparkSession, data_dir: str, *, setback: float = 21.0
) -> DataFrame:
    """Count the hours per room and day in which the room was heated but no motion was detected.

    ``excess_degree_hours`` measures the avoidable heating above the ``setback`` temperature.
    """
    data = Dataset(spark, data_dir)
    return rooms.find_heated_empty_rooms(
        rooms.aggregate_room_hours(data.readings(TEMPERATURE, MOTION), data["sensors"]),
        setback,
    )


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and humidity per room.

    Uses hourly means because the two sensor types do not report at the same timestamps.
    """
    data = Dataset(spark, data_dir)
    return rooms.compute_climate_correlation(
        rooms.aggregate_room_hours(data.readings(*CLIMATE), data["sensors"])
    )


def room_climate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature reading to the room's latest humidity reading, with a one-hour tolerance.

    Comfort, dew point and mould risk all depend on both measurements.
    """
    data = Dataset(spark, data_dir)
    return rooms.join_climate_readings(
        data.readings(TEMPERATURE), data.readings(HUMIDITY), data["sensors"]
    )


def readings_by_past_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate climate readings per room and day, using each sensor's point-in-time location.

    Joining to the current registry would attribute a relocated sensor's entire history to its new room.
    """
    data = Dataset(spark, data_dir)
    return rooms.aggregate_climate_by_historical_location(
        data.readings(*CLIMATE), data["sensors"], data["sensor_updates"]
    )
