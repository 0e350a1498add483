"""Plans for the full dashboard refresh and for individual panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.times import DAY
from roomtide.jobs.reporting import latest_per_sensor, refresh_dashboard
from roomtide.model import CLIMATE, KINDS, MOTION, TEMPERATURE, SensorKind
from roomtide.operators import dashboard
from roomtide.operators.selection import filter_by_kinds, filter_time_range
from roomtide.plans.context import REPORT_TIME, init_job_context
from roomtide.sources.dataset import Dataset


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish all panels and return the fleet overview with the number of published trend rows per sensor type.

    All panels are computed for the same ``as_of`` time and overwrite their previous versions, so the dashboard only
    needs to read small tables.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    panels = refresh_dashboard(data.store(), data["sensors"], lake, as_of, span)
    overview = panels["overview"]
    motion_rows = panels["location_motion"].select(F.lit(MOTION.name))
    trend_rows = panels["location_trends"].select("sensor_type").union(motion_rows)
    # A single aggregation preserves the one-row overview and counts the trend rows.
    return overview.unionByName(trend_rows, allowMissingColumns=True).agg(
        *[F.max(name).alias(name) for name in overview.columns],
        *[
            F.count_if(F.col("sensor_type") == kind.name).alias(
                f"{kind.name}_trend_rows"
            )
            for kind in KINDS
        ],
    )


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors that have reported and sensors detecting motion, and average the latest climate values."""
    return dashboard.fleet_overview(latest_readings(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each registered sensor, with its location.

    Recency is based on event time, so a late-arriving older reading never replaces a newer one.
    """
    return _get_latest_readings(Dataset(spark, data_dir), *KINDS)


def gauge_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each climate sensor's latest value, its gauge band and whether it is past the gauge's threshold."""
    return dashboard.gauges(_get_latest_readings(Dataset(spark, data_dir), *CLIMATE))


def motion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motion sensor's status (active or inactive) and the time of day of its latest reading."""
    return dashboard.motion_cards(
        _get_latest_readings(Dataset(spark, data_dir), MOTION)
    )


def location_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Compute hourly mean, min and max temperature and humidity per sensor and room over the last ``span``.

    Future-dated readings caused by clock skew are included. Sensors in the same room are aggregated separately.
    """
    trends = _get_recent_trends(Dataset(spark, data_dir), as_of, span, *CLIMATE)
    return dashboard.climate_trends(trends).orderBy("hour", "sensor_id")


def location_motion(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Compute hourly motion activity per sensor and room over the last ``span``.

    ``activity_rate`` is the percentage of samples with a detection; it is not time-weighted.
    """
    trends = _get_recent_trends(Dataset(spark, data_dir), as_of, span, MOTION)
    return dashboard.motion_trends(trends).orderBy("hour", "sensor_id")


def activity_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Compute the mean, max and min hourly motion activity per location over the last ``span``.

    Sensor-hours are weighted equally, regardless of sample count.
    """
    return dashboard.activity_summary(
        _get_recent_trends(Dataset(spark, data_dir), as_of, span, MOTION)
    )


def activity_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish motion activity pivoted by location and hour of day, and return it in long format.

    The heatmap shows when each room is in use. Hours with no readings for a location are filled with 0.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    matrix = dashboard.activity_matrix(_get_recent_trends(data, as_of, span, MOTION))
    return dashboard.unpivot_hour_matrix(
        lake.publish("dashboard/activity_heatmap", matrix), "activity_rate"
    )


def temperature_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Average plausible temperatures by location and hour of day over the last ``span``; empty cells are null."""
    data = Dataset(spark, data_dir)
    recent = filter_time_range(data.readings(TEMPERATURE), as_of - span)
    return dashboard.unpivot_hour_matrix(
        dashboard.temperature_matrix(recent, data["sensors"]), "avg_temp"
    )


def _get_latest_readings(data: Dataset, *kinds: SensorKind) -> DataFrame:
    latest = latest_per_sensor(data.store(*kinds), data.lake)
    return dashboard.enrich_latest_with_location(
        filter_by_kinds(latest, *(kinds or KINDS)), data["sensors"]
    )


def _get_recent_trends(
    data: Dataset, as_of: datetime, span: timedelta, *kinds: SensorKind
) -> DataFrame:
    return dashboard.recent_trends(data.readings(*kinds), data["sensors"], as_of, span)
