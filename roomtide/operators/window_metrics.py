"""Short-window statistics per sensor, in the long format of the metrics table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import is_true
from roomtide.functions.kinds import map_by_kind
from roomtide.functions.times import MINUTE, floor_time, timestamp_lit, shift_timestamp
from roomtide.model import KINDS, Kinds, SensorKind
from roomtide.operators.selection import filter_time_range
from roomtide.operators.sieve import BloomFilter
from roomtide.operators.trends import summarise
from roomtide.schemas import SERIES_KEY

WINDOW_DURATION = 5 * MINUTE
METRIC_KEY = ("sensor_id", "metric_name", "window_start", "window_end")
METRIC_COLUMNS = ("sensor_id", "metric_name", "value", "window_start", "window_end")


def summarise_trailing_window(
    readings: DataFrame, as_of: datetime, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Summarise each sensor over ``[as_of - duration, as_of)``. Sensors with no readings in the window are omitted."""
    bounds = {
        "window_start": timestamp_lit(as_of - duration),
        "window_end": timestamp_lit(as_of),
    }
    return summarise(
        filter_time_range(readings, as_of - duration, as_of), *SERIES_KEY
    ).withColumns(bounds)


def summarise_tumbling_windows(
    readings: DataFrame, duration: timedelta = WINDOW_DURATION, **extra_aggs: Column
) -> DataFrame:
    """Compute a summary and any ``extra_aggs`` per sensor for each non-empty, clock-aligned tumbling window."""
    summaries = summarise(
        readings,
        *SERIES_KEY,
        floor_time("timestamp", duration).alias("window_start"),
        **extra_aggs,
    )
    return summaries.withColumn("window_end", shift_timestamp("window_start", duration))


def window_stats(summaries: DataFrame) -> DataFrame:
    """Compute unrounded statistics from window summaries."""
    return summaries.select(
        *SERIES_KEY,
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        stats.mean().alias("avg_value"),
        stats.std_dev().alias("std_dev"),
        "reading_count",
        "window_start",
        "window_end",
    )


def to_metric_rows(
    summaries: DataFrame, *passthrough_cols: str, kinds: Kinds = KINDS
) -> DataFrame:
    """Unpivot window summaries into rows such as ``temp_avg`` and ``motion_rate``, rounded exactly to two decimals."""

    def build_metric_array(kind: SensorKind) -> Column:
        if kind.numeric:
            metrics = {
                "min": F.col("min_value"),
                "max": F.col("max_value"),
                "avg": stats.rounded_mean(),
                "std": stats.rounded_std_dev(),
            }
        else:
            metrics = {"rate": stats.rounded_mean(factor=100)}
        return F.array(
            *[
                F.struct(
                    F.lit(f"{kind.metric_prefix}_{name}").alias("metric_name"),
                    metric.cast(stats.METRIC_TYPE).alias("value"),
                )
                for name, metric in metrics.items()
            ]
        )

    return summaries.select(
        "sensor_id",
        F.inline(map_by_kind(build_metric_array, kinds)),
        "window_start",
        "window_end",
        *passthrough_cols,
    )


def is_late_for_window(
    duration: timedelta = WINDOW_DURATION, arrival_col: str = "created_at"
) -> Column:
    """Return whether a reading arrived at or after the end of its window. A null arrival time counts as on time."""
    return is_true(
        F.col(arrival_col)
        >= shift_timestamp(floor_time("timestamp", duration), duration)
    )


def recompute_late_window_metrics(
    readings: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Recompute metrics from all readings of each sensor window with late arrivals, counted in ``late_count``."""
    late_window_filter = BloomFilter(
        readings.filter(is_late_for_window(duration)),
        [*SERIES_KEY, floor_time("timestamp", duration)],
    )
    summaries = summarise_tumbling_windows(
        late_window_filter.candidates(readings),
        duration,
        late_count=F.count_if(is_late_for_window(duration)),
    )
    return to_metric_rows(summaries.filter(F.col("late_count") > 0), "late_count")
