"""Hourly, daily and monthly aggregations of readings.

Readings are always pre-aggregated per sensor before joining the registry, so the join processes only summaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import ColumnLike
from roomtide.functions.kinds import numeric_value, map_by_kind
from roomtide.functions.times import (
    HOUR,
    floor_time,
    trunc_hour,
    format_month,
    trunc_month,
)
from roomtide.model import KINDS, Kinds
from roomtide.operators.locations import with_known_location, with_location
from roomtide.schemas import SERIES_KEY


def summarise(readings: DataFrame, *by: ColumnLike, **extra_aggs: Column) -> DataFrame:
    """Compute a mergeable summary and any ``extra_aggs`` per group. Motion is encoded as 1 or 0."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        readings.withColumn("value", numeric_value())
        .groupBy(*by)
        .agg(*stats.moment_aggregates(), *aliased_aggs)
    )


def to_partial_summaries(
    readings: DataFrame, *passthrough_cols: ColumnLike
) -> DataFrame:
    """Convert each reading to a single-row summary, so that one aggregation can merge it with existing summaries."""
    sums = [
        term.cast("bigint").alias(name)
        for name, term in stats.sum_terms(stats.to_cents(numeric_value())).items()
    ]
    return readings.select(
        *passthrough_cols,
        *sums,
        numeric_value().alias("min_value"),
        numeric_value().alias("max_value"),
    )


def compute_average(readings: DataFrame, *by: ColumnLike) -> DataFrame:
    """Compute ``avg_value`` and ``reading_count`` per group."""
    return readings.groupBy(*by).agg(
        stats.mean(F.sum(stats.to_cents()), F.count("value")).alias("avg_value"),
        F.count("*").alias("reading_count"),
    )


def compute_hourly_trends(readings: DataFrame) -> DataFrame:
    """Compute the mean, min and max value per sensor and hour, or the sample count and activity rate for motion."""
    sample_count = F.count("detected")
    return readings.groupBy(*SERIES_KEY, trunc_hour().alias("hour")).agg(
        stats.mean(F.sum(stats.to_cents()), F.count("value")).alias("avg_value"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
        F.nullifzero(sample_count).alias("total_events"),
        F.try_divide(F.count_if("detected") * 100.0, sample_count).alias(
            "activity_rate"
        ),
    )


def compute_aggregated_metrics(
    readings: DataFrame,
    sensors: DataFrame,
    period: timedelta = HOUR,
    kinds: Kinds = KINDS,
) -> DataFrame:
    """Return one wide row of non-null metrics per sensor and period, for sensors with a known location."""
    summaries = summarise(
        readings, *SERIES_KEY, floor_time("timestamp", period).alias("timestamp")
    )
    return with_known_location(summaries, sensors).select(
        "sensor_id",
        "sensor_type",
        "location",
        "timestamp",
        stats.mean().alias("avg_value"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        F.col("reading_count").alias("count"),
        map_by_kind(lambda kind: kind.unit, kinds).alias("unit"),
    )


def compute_climate_rollup(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Roll up statistics per sensor type by location and month, by location, by month, and overall."""
    monthly = with_location(
        summarise(readings, *SERIES_KEY, trunc_month().alias("month")), sensors
    )
    # Ordered by grouping id, which is used to look up the level name.
    grouping_sets = {
        "location_month": ["sensor_type", "location", "month"],
        "location": ["sensor_type", "location"],
        "month": ["sensor_type", "month"],
        "total": ["sensor_type"],
    }
    return (
        monthly.groupingSets(
            list(grouping_sets.values()), "sensor_type", "location", "month"
        )
        .agg(
            F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.count_distinct("sensor_id").alias("sensor_count"),
            *stats.merge_moment_aggregates(),
        )
        .select(
            "sensor_type",
            "level",
            "location",
            format_month("month").alias("month"),
            "reading_count",
            "sensor_count",
            stats.mean().alias("avg_value"),
            "min_value",
            "max_value",
        )
    )
