"""Plans for lookups, window statistics, trends and summary tables."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, union_all
from roomtide.functions.times import (
    DAY,
    HOUR,
    trunc_day,
    trunc_hour,
    start_of_day,
    trunc_month,
    period_start,
)
from roomtide.jobs import summaries
from roomtide.model import CLIMATE, TEMPERATURE
from roomtide.operators import (
    distributions,
    formulas,
    resampling,
    selection,
    trends,
    window_metrics,
)
from roomtide.operators.window_metrics import METRIC_COLUMNS, WINDOW_DURATION
from roomtide.plans.context import REPORT_SENSOR, REPORT_TIME, init_job_context
from roomtide.sources.dataset import Dataset
from roomtide.sources.lake import with_month

# Month boundaries around the default report time, used as bounds for the default date ranges.
DECEMBER = datetime(2024, 12, 1, tzinfo=UTC)
JANUARY = datetime(2025, 1, 1, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
MARCH = datetime(2025, 3, 1, tzinfo=UTC)
EXAMPLE_FORMULAS = (
    "temp_swing = temp_max - temp_min; dew_point = temp_avg - (100 - humidity_avg) / 5; "
    "idle_warmth = (temp_avg - 18) * (1 - motion_rate / 100); stale_air = co2_avg / 10"
)

log = logging.getLogger(__name__)


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_TIME - HOUR,
    end: datetime | None = None,
) -> DataFrame:
    """Return temperature readings from ``start`` (inclusive) to an optional ``end`` (exclusive).

    Without ``end``, future-dated readings caused by clock skew are included. When reading from a lake, month
    partitions outside the range are pruned.
    """
    return _read_temperatures(spark, data_dir, start, end).select(
        "id", "sensor_id", "value", "timestamp", "created_at"
    )


def lookup_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_id: str = REPORT_SENSOR,
    as_of: datetime = REPORT_TIME,
    row_id: int | None = None,
) -> DataFrame:
    """Look up temperature readings by sensor (last 24 hours), by exact timestamp and by ID (the last by default).

    The ``lookup`` column identifies which lookup matched. A row appears once for each lookup that it matches.
    """
    readings = _read_temperatures(spark, data_dir)
    lookups = {
        "sensor": selection.filter_by_sensor(
            selection.filter_after(readings, as_of - DAY), sensor_id
        ),
        "timestamp": selection.filter_at_time(readings, as_of),
        "id": selection.filter_by_id(readings, row_id),
    }
    return union_all(
        matches.select(
            F.lit(name).alias("lookup"), "id", "sensor_id", "value", "timestamp"
        )
        for name, matches in lookups.items()
    )


def window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    length: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Compute unrounded statistics per climate sensor over a trailing window (five minutes by default).

    The window start is inclusive and the end is exclusive. Sensors with no readings in the window are omitted.
    """
    readings = Dataset(spark, data_dir).readings(*CLIMATE)
    return window_metrics.window_stats(
        window_metrics.summarise_trailing_window(readings, as_of, length)
    )


def store_window_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    length: timedelta = WINDOW_DURATION,
    lake_dir: str | None = None,
) -> DataFrame:
    """Append per-sensor metrics for the trailing window to the metrics table and return the stored rows.

    Intended to run once per window (five minutes by default); reruns are idempotent. Metrics are min, max, mean and
    standard deviation for climate sensors, and detection rate for motion sensors.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    summaries.store_window_metrics(data.readings(), lake, as_of, length)
    return summaries.filter_to_window(
        lake["window_metrics"].read(), as_of, length
    ).select(*METRIC_COLUMNS)


def backfill_late_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    length: timedelta = WINDOW_DURATION,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert metrics affected by late-arriving readings and return each metric's old and new value.

    The live jobs write each window once and never update it. If the metrics table does not exist, it is first seeded
    with the metrics they would have written. Pass ``since`` on routine runs to avoid scanning older windows.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    if not lake["window_metrics"].exists():
        summaries.write_on_time_metrics(data.readings(), lake, length)
    start = period_start(since, length) if since else None
    return summaries.backfill_late_windows(
        selection.filter_time_range(data.readings(), start), lake, length
    )


def sensor_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    span: timedelta = DAY,
) -> DataFrame:
    """Compute hourly temperature, humidity and motion trends per sensor over ``span`` (24 hours by default).

    The first and last hours are partial, and hours with no readings are omitted.
    """
    readings = selection.filter_time_range(
        Dataset(spark, data_dir).readings(), as_of - span, as_of
    )
    return trends.compute_hourly_trends(readings).orderBy("hour", "sensor_id")


def range_average(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DECEMBER,
    end: datetime = JANUARY,
) -> DataFrame:
    """Compute the mean temperature and reading count per sensor over a date range."""
    return _mean_temperature(
        _read_temperatures(spark, data_dir, start, end), "sensor_id"
    )


def monthly_average(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DECEMBER,
    end: datetime = MARCH,
) -> DataFrame:
    """Compute the mean temperature per sensor and calendar month."""
    monthly = _mean_temperature(
        _read_temperatures(spark, data_dir, start, end),
        "sensor_id",
        trunc_month().alias("month"),
    )
    return monthly.select(
        "sensor_id", start_of_day("month").alias("month"), "avg_temp"
    ).orderBy(F.asc_nulls_last("sensor_id"), "month")


def daily_average(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_id: str = REPORT_SENSOR,
    start: datetime = JANUARY,
    end: datetime = FEBRUARY,
) -> DataFrame:
    """Compute the daily mean temperature for a single sensor."""
    readings = selection.filter_by_sensor(
        _read_temperatures(spark, data_dir, start, end), sensor_id
    )
    return (
        _mean_temperature(readings, trunc_day().alias("day"))
        .drop("reading_count")
        .orderBy("day")
    )


def fleet_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean temperature across all sensors.

    Readings are weighted equally, so sensors that report more often contribute more to the mean.
    """
    hourly = _mean_temperature(
        _read_temperatures(spark, data_dir), trunc_hour().alias("hour")
    )
    return hourly.drop("reading_count").orderBy("hour")


def aggregated_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = HOUR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish a wide table of mean, min, max and count per sensor and ``period`` (hourly by default).

    Covers the full history of every sensor with a location. Long-range charts query this table instead of the
    readings. Motion is encoded as 1 or 0.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    metrics = trends.compute_aggregated_metrics(
        data.readings(), data["sensors"], period
    )
    return lake.publish("aggregated_metrics", with_month(metrics)).drop("month")


def incremental_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the daily summary table with readings ingested since the last run.

    Readings are processed in up to three loads: the backlog, those ingested yesterday, and the remainder. Each load
    is merged into the affected days, so late-arriving readings are included without reaggregating the full history.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    today = period_start(as_of, DAY)
    summaries.merge_incremental_loads(
        data.readings(*CLIMATE), lake, [today - DAY, today]
    )
    return summaries.daily_rollup(lake)


def custom_metrics(
    spark: SparkSession, data_dir: str, *, definitions: str = EXAMPLE_FORMULAS
) -> DataFrame:
    """Evaluate user-defined metrics per room and hour from semicolon-separated ``name = formula`` definitions.

    A formula is an arithmetic expression over ``motion_rate`` and the ``temp_`` and ``humidity_`` columns suffixed
    with ``min``, ``max`` or ``avg``. Invalid formulas are logged and skipped.
    """
    data, metrics = Dataset(spark, data_dir), {}
    room_metrics = formulas.hourly_room_metrics(data.readings(), data["sensors"])
    input_columns = room_metrics.drop("location", "hour").columns
    for name, _, formula in (
        part.partition("=") for part in definitions.split(";") if part.strip()
    ):
        try:
            metrics[name.strip()] = formulas.parse_formula(formula, input_columns)
        except ValueError as error:
            log.warning("The metric %s is skipped: %s", name.strip(), error)
    return formulas.evaluate(room_metrics, metrics)


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature and humidity by location and month, with subtotals and a grand total.

    The ``level`` column distinguishes subtotal rows from sensors with a null location. Means are computed from
    individual readings, not from subgroup means.
    """
    data = Dataset(spark, data_dir)
    return trends.compute_climate_rollup(data.readings(*CLIMATE), data["sensors"])


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly histograms of temperature and humidity values.

    Bins are one unit wide and start at the lower bound of the valid range. Underflow and overflow bins hold
    out-of-range values, such as error codes.
    """
    return distributions.value_histogram(Dataset(spark, data_dir).readings(*CLIMATE))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide 5th, 50th and 95th percentiles of temperature and humidity per day and month.

    Percentiles describe the typical range even when a few error codes would skew the mean, min and max.
    """
    return distributions.value_percentiles(Dataset(spark, data_dir).readings(*CLIMATE))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors reporting on each day and in its trailing week.

    A drop in the daily count relative to the weekly count indicates an outage. The error is typically within 1%.
    """
    return distributions.active_sensors(Dataset(spark, data_dir).readings())


def approx_chatty_sensors(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find sensors that produce at least ``share`` (1% by default) of the monthly readings for their type.

    These heavy hitters are usually misconfigured and drive up storage costs.
    """
    return distributions.chatty_sensors(Dataset(spark, data_dir).readings(), share)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each climate time series to at most four readings per day, preserving peaks.

    Keeps each day's first, last, minimum and maximum readings, with flag columns to identify them.
    """
    return resampling.downsample(Dataset(spark, data_dir).readings(*CLIMATE))


def smoothed_readings(
    spark: SparkSession, data_dir: str, *, weight: float = 0.2
) -> DataFrame:
    """Return each plausible climate reading with its exponentially weighted moving average.

    Smoothing reduces noise to expose the trend. ``weight`` is the smoothing factor applied to each new value.
    """
    return resampling.smooth(Dataset(spark, data_dir).readings(*CLIMATE), weight)


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, *, max_gap_hours: int = 24
) -> DataFrame:
    """Resample each climate time series to hourly intervals and fill short gaps by linear interpolation.

    Charts and models need evenly spaced values. Interpolated hours have a ``reading_count``
    of 0.
    """
    return resampling.fill_hourly_gaps(
        Dataset(spark, data_dir).readings(*CLIMATE), max_gap_hours
    )


def _read_temperatures(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    return selection.filter_time_range(
        Dataset(spark, data_dir).readings(TEMPERATURE), start, end
    )


def _mean_temperature(readings: DataFrame, *by: ColumnLike) -> DataFrame:
    return trends.compute_average(readings, *by).withColumnRenamed(
        "avg_value", "avg_temp"
    )
