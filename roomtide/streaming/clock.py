"""Event-time helpers whose watermark is driven by arrival time rather than sensor clocks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import MINUTE, SECOND, to_interval_string, shift_timestamp

GRACE_PERIOD = 10 * MINUTE
EVENT_TIME = "event_time"
# Spark's watermark starts in 1970 and would drop anything earlier, so event time is offset by exactly 2,000 years.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def end_of_feed_timestamp() -> Column:
    """Return a sentinel timestamp far beyond the year 9999, the arrival time of an otherwise empty end-of-feed marker."""
    return F.timestamp_seconds(F.lit(10**12))


def drop_end_of_feed_marker(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("received_at") != end_of_feed_timestamp())


def arrival_time() -> Column:
    """Return a stored reading's arrival time, falling back to its measurement timestamp."""
    return F.coalesce("created_at", "timestamp")


def is_on_time(grace: timedelta = GRACE_PERIOD) -> Column:
    """Return whether a stored reading arrived at most ``grace`` after its timestamp."""
    return arrival_time() <= shift_timestamp("timestamp", grace)


def with_arrival_watermark(
    stream: DataFrame, arrival: Column, lag: timedelta, condition: Column
) -> DataFrame:
    """Filter by ``condition``, derive event time from ``timestamp``, and set a watermark ``lag`` behind ``arrival``.

    A watermark on ``timestamp`` itself would let one sensor with a fast clock close every sensor's windows early.
    Arrival time is monotonic, and ``condition`` must reject rows that are more than ``lag`` late, so the result
    does not depend on micro-batch boundaries.
    """
    # The extra second keeps a row that is exactly ``lag`` late ahead of the watermark.
    delay = to_interval_string(lag + SECOND)
    watermarked = stream.withColumn(
        "_arrival", shift_timestamp(arrival, _EVENT_TIME_OFFSET)
    ).withWatermark("_arrival", delay)
    # Every record must advance the watermark. Spark would push a plain filter below it, but not a generator.
    filtered = watermarked.select(
        F.inline(F.when(condition, F.array(F.struct(*stream.columns))))
    )
    # Stateful operators use column metadata to identify the column to compare with the watermark.
    with_event_time = filtered.withColumn(
        EVENT_TIME, shift_timestamp("timestamp", _EVENT_TIME_OFFSET)
    )
    return with_event_time.withMetadata(
        EVENT_TIME, watermarked.schema["_arrival"].metadata
    )


def filter_on_time_readings(
    readings: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Drop late rows from a stream of stored readings and add a watermark for event-time windowing."""
    return with_arrival_watermark(readings, arrival_time(), grace, is_on_time(grace))


def event_time_window(duration: timedelta, slide: timedelta) -> Column:
    """Group event times into windows that start at each clock-aligned multiple of ``slide``."""
    return F.window(
        EVENT_TIME,
        to_interval_string(duration),
        to_interval_string(slide),
        to_interval_string(_EVENT_TIME_OFFSET % slide),
    )


def window_bound(bound: str) -> Column:
    """Return the ``start`` or ``end`` of an :func:`event_time_window`, with the event-time offset removed."""
    return shift_timestamp(f"window.{bound}", -_EVENT_TIME_OFFSET)


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace an :func:`event_time_window` column with ``window_start`` and ``window_end``."""
    return df.withColumns(
        {f"window_{bound}": window_bound(bound) for bound in ("start", "end")}
    ).drop("window")
