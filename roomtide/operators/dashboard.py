"""Datasets for the dashboard panels. All panels derive from two DataFrames: latest readings and hourly trends."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import pushdown_barrier
from roomtide.functions.kinds import map_by_kind
from roomtide.functions.times import DAY, trunc_hour, hour_of_day, format_time_of_day
from roomtide.model import CLIMATE, HUMIDITY, MOTION, TEMPERATURE, Kinds, SensorKind
from roomtide.operators.locations import with_location
from roomtide.operators.selection import filter_by_kinds, plausible, filter_time_range
from roomtide.operators.trends import compute_hourly_trends, summarise
from roomtide.schemas import SERIES_KEY
from roomtide.session import materialize

LATEST_COLUMNS = [*SERIES_KEY, "id", "timestamp", "value", "detected"]
# Lower bounds of a gauge's middle and high bands, as fractions of its range.
GAUGE_BAND_THRESHOLDS = (Decimal("0.33"), Decimal("0.66"))


def latest_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the latest reading for each registered sensor, with its location."""
    return enrich_latest_with_location(latest_per_sensor(readings), sensors)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor and type; the highest id breaks ties.

    Timestamp and id are packed into one number so that Spark uses hash aggregation instead of sorting all rows.
    """
    decimal_type = "decimal(20,0)"
    recency = F.unix_micros("timestamp").cast(decimal_type) * F.lit(
        Decimal(2**64)
    ) + F.col("id").cast(decimal_type)
    agg_exprs = [
        F.max_by(name, "recency").alias(name)
        for name in LATEST_COLUMNS
        if name not in SERIES_KEY
    ]
    return (
        readings.select(*LATEST_COLUMNS, pushdown_barrier({"recency": recency}))
        .groupBy(*SERIES_KEY)
        .agg(*agg_exprs)
    )


def enrich_latest_with_location(latest: DataFrame, sensors: DataFrame) -> DataFrame:
    return with_location(latest, sensors).select(*latest.columns, "location")


def gauges(latest: DataFrame, kinds: Kinds = CLIMATE) -> DataFrame:
    """Assign each latest value a gauge band within the valid range, and compare it with the high alert limit."""

    def classify_band(kind: SensorKind) -> Column:
        low, high = (Decimal(str(bound)) for bound in kind.valid_range)
        middle_start, high_start = (
            low + (high - low) * fraction for fraction in GAUGE_BAND_THRESHOLDS
        )
        return (
            F.when(F.col("value") < middle_start, "low")
            .when(F.col("value") < high_start, "middle")
            .otherwise("high")
        )

    threshold = map_by_kind(lambda kind: kind.alert_limits[1], kinds)
    return filter_by_kinds(latest, *kinds).select(
        *SERIES_KEY,
        "location",
        "value",
        map_by_kind(classify_band, kinds).alias("band"),
        threshold.alias("threshold"),
        (F.col("value") > threshold).alias("over_threshold"),
    )


def motion_cards(latest: DataFrame) -> DataFrame:
    return filter_by_kinds(latest, MOTION).select(
        "sensor_id",
        "location",
        F.when(F.col("detected"), "Active").otherwise("Inactive").alias("status"),
        format_time_of_day("timestamp").alias("last_time"),
    )


def fleet_overview(latest: DataFrame) -> DataFrame:
    """Return one row with counts of reporting and motion-detecting sensors, and the means of the latest values."""

    def mean_for_kind(kind: SensorKind) -> Column:
        value = F.when(F.col("sensor_type") == kind.name, stats.to_cents())
        return stats.mean(F.sum(value), F.count(value))

    return latest.agg(
        F.count("*").alias("total_sensors"),
        F.count("detected").alias("motion_sensors"),
        F.count_if("detected").alias("active_motion"),
        mean_for_kind(TEMPERATURE).alias("avg_temperature"),
        mean_for_kind(HUMIDITY).alias("avg_humidity"),
    )


def recent_trends(
    readings: DataFrame, sensors: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Compute hourly trends for registered sensors since ``as_of - lookback``, including future-dated readings."""
    return with_location(
        compute_hourly_trends(filter_time_range(readings, as_of - lookback)), sensors
    )


def climate_trends(trends: DataFrame) -> DataFrame:
    return filter_by_kinds(trends, *CLIMATE).select(
        *SERIES_KEY, "hour", "avg_value", "min_value", "max_value", "location"
    )


def motion_trends(trends: DataFrame) -> DataFrame:
    return filter_by_kinds(trends, MOTION).select(
        "sensor_id", "hour", "total_events", "activity_rate", "location"
    )


def activity_summary(motion: DataFrame) -> DataFrame:
    """Compute the unweighted mean, maximum and minimum hourly activity rate per location."""
    agg_funcs = {"avg_rate": F.avg, "max_rate": F.max, "min_rate": F.min}
    return (
        motion.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            *[
                stats.round_half_even(agg_func("activity_rate")).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
    )


def pivot_by_hour(trends: DataFrame, agg_expr: Column) -> DataFrame:
    """Pivot hourly metrics with ``agg_expr`` into one row per location and one column per observed ``HH:00``."""
    labels = [f"{hour:02d}:00" for hour in range(24)]
    labelled = trends.dropna(subset="location").withColumn(
        "hour_label", F.get(F.lit(labels), hour_of_day("hour"))
    )
    pivoted = materialize(
        labelled.groupBy("location").pivot("hour_label", labels).agg(agg_expr)
    )
    non_null_counts = pivoted.agg(
        *[F.count(label).alias(label) for label in labels]
    ).first()
    return pivoted.select(
        "location", *[label for label in labels if non_null_counts[label]]
    )


def activity_matrix(motion: DataFrame) -> DataFrame:
    """Build the motion heatmap, filling in 0 where a location has no readings for an hour."""
    return pivot_by_hour(motion, F.avg("activity_rate")).fillna(0.0)


def temperature_matrix(temperatures: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build the mean temperature heatmap from plausible readings only, which excludes error codes."""
    hourly = with_location(
        summarise(plausible(temperatures), "sensor_id", trunc_hour().alias("hour")),
        sensors,
    )
    return pivot_by_hour(hourly, stats.mean(F.sum("cents_sum"), F.sum("reading_count")))


def unpivot_hour_matrix(matrix: DataFrame, value_col: str) -> DataFrame:
    """Unpivot an hour matrix into one row per location and hour label."""
    labels = matrix.columns[1:]
    cells = F.arrays_zip(F.lit(labels), F.array(*labels)).cast(
        f"array<struct<hour_label:string,{value_col}:double>>"
    )
    return matrix.select("location", F.inline(cells))
