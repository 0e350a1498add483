"""Room-level analytics that combine readings across a location's sensors and sensor types."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.kinds import in_valid_range
from roomtide.functions.times import (
    HOUR,
    MINUTE,
    trunc_day,
    trunc_hour,
    hour_of_day,
    to_micros,
    micros_between,
)
from roomtide.model import HUMIDITY, KINDS, MOTION, TEMPERATURE, SensorKind
from roomtide.operators.asof import asof_join
from roomtide.operators.locations import (
    group_by_room_hour,
    with_known_location,
    with_location,
)
from roomtide.operators.registry import get_location_changes
from roomtide.operators.selection import (
    drop_null_sensor_ids,
    plausible,
    filter_time_range,
)
from roomtide.operators.series import build_sensor_series
from roomtide.operators.trends import compute_average, summarise
from roomtide.schemas import SERIES_KEY
from roomtide.session import materialize


def aggregate_room_hours(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Aggregate readings by location and hour, with one column per kind for the mean of its in-range readings, or null.

    The mean of ``motion`` is the fraction of samples with a detection. ``<kind>_reported`` is the mean of all
    readings, and ``implausible_readings`` counts those outside their valid range.
    """

    def pooled_mean(kind: SensorKind, condition: Column) -> Column:
        is_included = (F.col("sensor_type") == kind.name) & condition
        return stats.mean(
            *[
                F.sum(F.when(is_included, F.col(name)))
                for name in ("cents_sum", "reading_count")
            ]
        )

    hourly = summarise(
        readings,
        *SERIES_KEY,
        trunc_hour().alias("hour"),
        in_valid_range().alias("plausible"),
    )
    return group_by_room_hour(hourly, sensors).agg(
        *[pooled_mean(kind, F.col("plausible")).alias(kind.name) for kind in KINDS],
        *[
            pooled_mean(kind, F.lit(True)).alias(f"{kind.name}_reported")
            for kind in KINDS
        ],
        F.sum(F.when(F.col("plausible"), 0).otherwise(F.col("reading_count"))).alias(
            "implausible_readings"
        ),
    )


def compute_peer_offsets(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the offset of each sensor's hourly means from those of other sensors of the same type and room.

    The peer mean is derived by subtracting the sensor's own value from the room total, which avoids a self-join.
    """
    peer_keys = ["sensor_type", "location", "hour"]
    means = materialize(
        with_known_location(
            compute_average(
                plausible(readings), *SERIES_KEY, trunc_hour().alias("hour")
            ),
            sensors,
        )
    )
    totals = means.groupBy(peer_keys).agg(
        F.sum("avg_value").alias("total"), (F.count("*") - 1).alias("peers")
    )
    offset = F.col("avg_value") - (F.col("total") - F.col("avg_value")) / F.col("peers")
    return (
        means.join(materialize(totals.filter("peers > 0")), peer_keys)
        .groupBy(*SERIES_KEY, "location")
        .agg(
            F.count("*").alias("compared_hours"),
            stats.snap_to_zero(F.avg(offset)).alias("mean_offset"),
            stats.snap_to_zero(F.avg(F.abs(offset))).alias("mean_abs_offset"),
        )
    )


def compute_climate_correlation(
    room_hours: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Compute each room's Pearson correlation of hourly temperature and humidity from :func:`aggregate_room_hours`."""
    climate_cols = (TEMPERATURE.name, HUMIDITY.name)
    temperature, humidity = climate_cols
    # Compare min and max, since floating-point error can give a constant series a non-zero variance.
    both_vary = (F.min(temperature) < F.max(temperature)) & (
        F.min(humidity) < F.max(humidity)
    )
    coefficient = F.try_divide(
        F.covar_pop(*climate_cols), F.stddev_pop(temperature) * F.stddev_pop(humidity)
    )
    return (
        room_hours.dropna(subset=climate_cols)
        .groupBy("location")
        .agg(
            F.count("*").alias("paired_hours"),
            F.avg(temperature).alias("avg_temperature"),
            F.avg(humidity).alias("avg_humidity"),
            F.when(both_vary, coefficient).alias("correlation"),
        )
        .filter(F.col("paired_hours") >= min_hours)
    )


def find_heated_empty_rooms(room_hours: DataFrame, setback: float = 21.0) -> DataFrame:
    """Count unoccupied hours above ``setback`` per room and day. Hours without motion data do not count as empty."""
    is_empty = F.col(MOTION.name) == 0
    excess_degrees = F.col(TEMPERATURE.name) - setback
    is_heated_empty = is_empty & (excess_degrees > 0)
    return (
        room_hours.dropna(subset=[TEMPERATURE.name, MOTION.name])
        .groupBy("location", trunc_day("hour").alias("day"))
        .agg(
            F.count("*").alias("observed_hours"),
            F.count_if(is_empty).alias("empty_hours"),
            F.count_if(is_heated_empty).alias("heated_empty_hours"),
            F.sum(F.when(is_heated_empty, excess_degrees).otherwise(0.0)).alias(
                "excess_degree_hours"
            ),
        )
    )


def join_climate_readings(
    temperatures: DataFrame,
    humidities: DataFrame,
    sensors: DataFrame,
    tolerance: timedelta = HOUR,
) -> DataFrame:
    """As-of join each temperature reading to the latest humidity reading in its room, within ``tolerance``."""
    joined = asof_join(
        with_known_location(temperatures, sensors).select(
            "id", "sensor_id", "location", "timestamp", "value"
        ),
        with_known_location(humidities, sensors).select(
            "location", "timestamp", "id", "value"
        ),
        "location",
        tolerance,
    )
    return joined.select(
        "id",
        "sensor_id",
        "location",
        "timestamp",
        F.col("value").alias("temperature"),
        F.col("match.id").alias("humidity_id"),
        F.col("match.timestamp").alias("humidity_at"),
        F.col("match.value").alias("humidity"),
    )


def find_drops_after_motion(
    temperatures: DataFrame,
    motion: DataFrame,
    sensors: DataFrame,
    min_drop: Decimal = Decimal("1.50"),
    tolerance: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find sharp drops between a sensor's consecutive readings that occur shortly after motion in the same room."""
    lagged = build_sensor_series(temperatures).with_previous(
        previous_at="timestamp", previous_value="value"
    )
    is_drop = (F.col("previous_value") - F.col("value") >= min_drop) & (
        micros_between("previous_at", "timestamp") <= to_micros(tolerance)
    )
    drops = with_known_location(lagged.filter(is_drop), sensors).select(
        "id", "sensor_id", "location", "timestamp", "value", "previous_value"
    )
    detections = with_known_location(motion.filter("detected"), sensors).select(
        "location", "timestamp", "id"
    )
    # Materialize the few drops: the as-of join scans its input more than once, and recomputing them sorts all readings.
    matched = asof_join(materialize(drops), detections, "location", tolerance)
    return matched.filter(F.col("match").isNotNull()).select(
        *drops.columns, F.col("match.timestamp").alias("motion_at")
    )


def find_unexpected_motion(
    motion: DataFrame,
    sensors: DataFrame,
    since: datetime,
    min_samples: int = 5,
    max_percent: int = 5,
) -> DataFrame:
    """Find detections at or after ``since`` for a location and hour of day with little or no earlier motion."""
    slot_keys = ["location", "hour_of_day"]
    motion_with_hour = motion.withColumn("hour_of_day", hour_of_day())
    sensor_history = (
        filter_time_range(motion_with_hour, end=since)
        .groupBy("sensor_id", "hour_of_day")
        .agg(F.count("*").alias("samples"), F.count_if("detected").alias("detections"))
    )
    samples = F.col("history_samples")
    detections = F.col("history_detections")
    inactive_slots = (
        with_known_location(sensor_history, sensors)
        .groupBy(*slot_keys)
        .agg(
            F.sum("samples").alias("history_samples"),
            F.sum("detections").alias("history_detections"),
        )
        .filter((samples >= min_samples) & (detections * 100 <= samples * max_percent))
    )
    recent = with_known_location(
        filter_time_range(motion_with_hour, since).filter("detected"), sensors
    )
    # Spark cannot split a skewed join partition when the other side is an unmaterialized aggregation.
    return recent.join(materialize(inactive_slots), slot_keys).select(
        "id", "sensor_id", "location", "timestamp", samples, detections
    )


def aggregate_climate_by_historical_location(
    readings: DataFrame, sensors: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute daily statistics per room, attributing each reading to its sensor's location at event time.

    Readings are pre-aggregated per sensor and day before the as-of join to location changes. Only days on which a
    sensor moved are aggregated per timestamp.
    """
    moves = materialize(get_location_changes(updates))
    sensor_day_keys = ["sensor_id", "day"]
    dated_readings, move_days = (
        df.withColumn("day", trunc_day())
        for df in (drop_null_sensor_ids(readings), moves)
    )
    per_day = summarise(
        dated_readings, *SERIES_KEY, "day", timestamp=F.min("timestamp"), id=F.min("id")
    )
    per_timestamp = summarise(
        dated_readings.join(move_days, sensor_day_keys, "left_semi"),
        *SERIES_KEY,
        "day",
        "timestamp",
        id=F.min("id"),
    )
    partial_summaries = (
        materialize(per_day)
        .join(move_days, sensor_day_keys, "left_anti")
        .unionByName(materialize(per_timestamp))
    )
    location_summaries = (
        asof_join(partial_summaries, moves, "sensor_id")
        .groupBy(
            *SERIES_KEY,
            trunc_day().alias("day"),
            F.col("match").isNotNull().alias("has_moved"),
            F.col("match.location").alias("moved_to"),
        )
        .agg(*stats.merge_moment_aggregates())
    )
    effective_location = F.when(F.col("has_moved"), F.col("moved_to")).otherwise(
        F.col("location")
    )
    return (
        with_location(location_summaries, sensors)
        .groupBy("sensor_type", effective_location.alias("location"), "day")
        .agg(
            F.count_distinct("sensor_id").alias("sensor_count"),
            *stats.merge_moment_aggregates(),
        )
        .select(
            "sensor_type",
            "location",
            "day",
            "reading_count",
            "sensor_count",
            stats.mean().alias("avg_value"),
        )
    )
