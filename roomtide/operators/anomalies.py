"""Sensor anomaly detection: outliers, stuck values and drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import is_true
from roomtide.functions.times import DAY, HOUR, trunc_day, to_micros, micros_between
from roomtide.operators.runs import find_runs
from roomtide.operators.selection import drop_null_sensor_ids, plausible
from roomtide.operators.series import build_sensor_series, with_trailing_sums
from roomtide.operators.trends import compute_average
from roomtide.schemas import READING_ORDER, SERIES_KEY

FLAT_SLOPE_TOLERANCE = 1e-9


def rolling_anomalies(
    readings: DataFrame,
    lookback: timedelta = DAY,
    min_baseline_count: int = 12,
    z_threshold: int = 3,
) -> DataFrame:
    """Return readings that are z-score outliers against the same sensor's preceding ``lookback`` window."""
    values = drop_null_sensor_ids(readings).select(*SERIES_KEY, *READING_ORDER, "value")
    with_baseline = with_trailing_sums(
        values, SERIES_KEY, lookback, **stats.sum_terms(stats.to_cents())
    )
    return (
        with_baseline.filter(
            (F.col("reading_count") >= min_baseline_count)
            & stats.is_outlier(stats.to_cents(), z_threshold)
        )
        .withColumns({"baseline_avg": stats.mean(), "baseline_std": stats.std_dev()})
        .filter(F.col("baseline_std") > 0)
        .select(
            "sensor_type",
            "id",
            "sensor_id",
            "timestamp",
            "value",
            F.col("reading_count").alias("baseline_count"),
            "baseline_avg",
            "baseline_std",
            ((F.col("value") - F.col("baseline_avg")) / F.col("baseline_std")).alias(
                "z_score"
            ),
        )
    )


def robust_baselines(
    readings: DataFrame, z_threshold: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative outlier removal (sigma clipping).

    Iterations run on counts per distinct value, so a sensor has fewer than 200,000 rows regardless of its
    reading count. All iterations share one shuffle, and ``rounds`` counts those that removed outliers.
    """
    sum_exprs = {
        name: F.sum(term * F.col("count"))
        for name, term in stats.sum_terms(F.col("cents")).items()
    }
    window_sums = {
        name: expr.over(Window.partitionBy(*SERIES_KEY))
        for name, expr in sum_exprs.items()
    }
    is_inlier = ~stats.is_outlier(F.col("cents"), z_threshold)
    value_counts = (
        drop_null_sensor_ids(readings)
        .groupBy(*SERIES_KEY, stats.to_cents().alias("cents"))
        .count()
    )
    count_cols = [f"size_before_{iteration}" for iteration in range(max_iterations)]
    for count_col in count_cols:
        value_counts = (
            value_counts.withColumns(window_sums)
            .filter(is_inlier)
            .withColumnRenamed("reading_count", count_col)
        )
    inlier_sums = value_counts.groupBy(*SERIES_KEY, *count_cols).agg(
        *[expr.alias(name) for name, expr in sum_exprs.items()]
    )
    return inlier_sums.select(
        *SERIES_KEY,
        F.col(count_cols[0]).alias("reading_count"),
        inlier_sums["reading_count"].alias("kept_count"),
        F.size(F.array_except(F.array(*count_cols), F.array("reading_count"))).alias(
            "rounds"
        ),
        stats.mean().alias("baseline"),
        stats.std_dev().alias("spread"),
    )


def find_stuck_periods(
    readings: DataFrame, min_timestamps: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find runs of a constant value. Counts distinct timestamps so that duplicate readings cannot form a run."""
    if min_timestamps < 2:
        raise ValueError("A spell takes at least two instants")
    meets_min_duration = micros_between("started_at", "ended_at") >= to_micros(
        min_duration
    )
    series = build_sensor_series(readings)

    def drop_isolated_values(df: DataFrame) -> DataFrame:
        """Drop readings that differ from both neighbours. Most do, and they cannot be part of a run."""
        value = F.col("value")
        is_isolated = (F.lag(value).over(series.window) != value) & (
            F.lead(value).over(series.window) != value
        )
        return df.withColumn("_alone", is_isolated).filter(~is_true(F.col("_alone")))

    runs = find_runs(
        series,
        drop_isolated_values,
        keep=meets_min_duration & (F.col("instants") >= min_timestamps),
        by=["value"],
    )
    return runs.select(
        *SERIES_KEY,
        "started_at",
        "ended_at",
        "value",
        F.col("row_count").alias("reading_count"),
    )


def sensor_drift(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Estimate drift by fitting a least-squares line to each sensor's daily means of plausible values."""
    daily_means = compute_average(
        plausible(readings), *SERIES_KEY, trunc_day().alias("day")
    )
    day_number = F.unix_date("day")
    regression = daily_means.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("day_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.regr_slope("avg_value", day_number).alias("slope"),
        F.avg("avg_value").alias("level"),
        (F.max(day_number) - F.avg(day_number)).alias("days_past_centre"),
    )
    slope = F.when(F.abs("slope") < FLAT_SLOPE_TOLERANCE, 0.0).otherwise(F.col("slope"))
    return regression.filter(F.col("day_count") >= min_days).select(
        *SERIES_KEY,
        "day_count",
        "first_day",
        "last_day",
        slope.alias("slope_per_day"),
        (F.col("level") + slope * F.col("days_past_centre")).alias("fitted_last"),
    )
