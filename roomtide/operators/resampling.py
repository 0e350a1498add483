"""Time series resampling for charts: downsampling, smoothing and gap filling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.functions.times import HOUR, trunc_day, to_micros, period_index
from roomtide.operators.selection import drop_null_sensor_ids, plausible
from roomtide.operators.series import build_sensor_series
from roomtide.operators.trends import compute_average
from roomtide.schemas import SERIES_KEY


def downsample(readings: DataFrame) -> DataFrame:
    """Keep each sensor's first, last, minimum and maximum reading per day (M4), preserving the plotted shape."""
    reading = F.struct("timestamp", "id", "value")
    agg_exprs = {
        "is_first": F.min(reading),
        "is_last": F.max(reading),
        "is_min": F.min_by(reading, F.struct("value", "timestamp", "id")),
        "is_max": F.min_by(reading, F.struct(-F.col("value"), "timestamp", "id")),
    }
    daily = (
        drop_null_sensor_ids(readings)
        .groupBy(trunc_day(), *SERIES_KEY)
        .agg(*[expr.alias(flag) for flag, expr in agg_exprs.items()])
    )
    selected = daily.withColumn(
        "reading", F.explode(F.array_distinct(F.array(*agg_exprs)))
    )
    return selected.select(
        "sensor_type",
        "reading.id",
        "sensor_id",
        "reading.timestamp",
        "reading.value",
        *[
            (F.col(f"{flag}.id") == F.col("reading.id")).alias(flag)
            for flag in agg_exprs
        ],
    )


def smooth(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Apply exponential smoothing to plausible values: ``alpha * value + (1 - alpha) * previous_smoothed``."""
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    result = build_sensor_series(plausible(readings)).with_smoothed(
        "smoothed", F.col("value").cast("double"), alpha
    )
    return result.select(
        "sensor_type", "id", "sensor_id", "timestamp", "value", "smoothed"
    )


def fill_hourly_gaps(readings: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Compute hourly means and fill gaps of up to ``max_gap_hours`` by linear interpolation.

    The window runs over hourly aggregates rather than raw readings, so high-volume sensors do not skew it.
    """
    hourly = compute_average(
        drop_null_sensor_ids(readings),
        *SERIES_KEY,
        period_index("timestamp", HOUR).alias("hour_number"),
    )
    hour_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_number")
    segments = hourly.withColumns(
        {
            "hours": F.lead("hour_number").over(hour_window) - F.col("hour_number"),
            "rise": F.lead("avg_value").over(hour_window) - F.col("avg_value"),
        }
    )
    gap_hours = F.col("hours") - 1
    steps = F.sequence(
        F.lit(0), F.when(is_true(gap_hours <= max_gap_hours), gap_hours).otherwise(0)
    )
    step = F.col("step")
    return segments.withColumn("step", F.explode(steps)).select(
        *SERIES_KEY,
        F.timestamp_micros((F.col("hour_number") + step) * to_micros(HOUR)).alias(
            "hour"
        ),
        F.when(step == 0, F.col("reading_count")).otherwise(0).alias("reading_count"),
        (
            F.col("avg_value")
            + F.when(step == 0, 0.0).otherwise(F.col("rise") * step / F.col("hours"))
        ).alias("value"),
    )
