"""Event-time window aggregations over streams of readings. Each window is written once, when the watermark passes it.

A stream may also contain sensor types that a job does not use. Those readings only advance its watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.stats import merge_moment_aggregates, percentage
from roomtide.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_interval_string,
    shift_timestamp,
)
from roomtide.jobs.summaries import to_metrics_table_rows
from roomtide.model import KINDS, MOTION, Kinds
from roomtide.operators.locations import with_known_location
from roomtide.operators.selection import filter_by_kinds
from roomtide.operators.trends import to_partial_summaries
from roomtide.operators.window_metrics import WINDOW_DURATION, to_metric_rows
from roomtide.schemas import SERIES_KEY
from roomtide.sources.lake import Lake
from roomtide.streaming.clock import (
    EVENT_TIME,
    GRACE_PERIOD,
    event_time_window,
    is_on_time,
    filter_on_time_readings,
    arrival_time,
    with_window_bounds,
)
from roomtide.streaming.pending import StatefulBatch, build_stateful_stream
from roomtide.streaming.runner import Stream, StreamingJob, build_append_stream


def window_metrics_stream(
    readings: DataFrame,
    lake: Lake,
    arrival: Column,
    lag: timedelta,
    condition: Column,
    length: timedelta = WINDOW_DURATION,
    kinds: Kinds = KINDS,
    downstream: bool = False,
) -> Stream:
    """Append each clock-aligned tumbling window to ``window_metrics`` once ``arrival`` is ``lag`` past its end.

    Only readings that satisfy ``condition`` are aggregated. The state holds six partial aggregates per open window.
    """
    start = floor_time("timestamp", length).alias("window_start")
    end = shift_timestamp("window_start", length)

    def to_partials(df: DataFrame) -> DataFrame:
        return to_partial_summaries(df.filter(condition), *SERIES_KEY, start)

    def process_batch(batch: StatefulBatch) -> None:
        partials = batch.pending.unionByName(batch.fresh.filter(~batch.was_final(end)))
        merged = partials.groupBy(*SERIES_KEY, "window_start").agg(
            *merge_moment_aggregates()
        )
        closed_windows = merged.filter(batch.is_final(end)).withColumn(
            "window_end", end
        )
        lake["window_metrics"].append(
            to_metrics_table_rows(to_metric_rows(closed_windows, kinds=kinds)),
            batch.load,
        )
        batch.leave(merged.filter(~batch.is_final(end)))

    return build_stateful_stream(
        "window_metrics",
        readings,
        lake,
        arrival,
        lag,
        to_partials,
        process_batch,
        downstream,
    )


def window_metrics_job(
    readings: DataFrame,
    lake: Lake,
    length: timedelta = WINDOW_DURATION,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Append windowed metrics of stored readings to ``window_metrics``, accepting data up to ``grace`` late."""
    return StreamingJob(
        window_metrics_stream(
            readings.drop("id"), lake, arrival_time(), grace, is_on_time(grace), length
        )
    )


def location_activity_job(
    motion: DataFrame,
    sensors: DataFrame,
    lake: Lake,
    length: timedelta = HOUR,
    every: timedelta = 15 * MINUTE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Append each room's motion detection rate per sliding window to ``location_activity``."""
    counts = (
        _get_room_motion(motion, sensors, grace)
        .groupBy("location", event_time_window(length, every))
        .agg(
            F.count("*").alias("total_events"),
            F.count_if("detected").alias("detections"),
        )
    )
    activity = with_window_bounds(counts).select(
        "location",
        "window_start",
        "window_end",
        "total_events",
        "detections",
        percentage("detections", "total_events").alias("activity_rate"),
    )
    return StreamingJob(build_append_stream("location_activity", activity, lake))


def occupancy_sessions_job(
    motion: DataFrame,
    sensors: DataFrame,
    lake: Lake,
    gap: timedelta = 30 * MINUTE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Group each room's detections at most ``gap`` apart into sessions, and append them to ``occupancy_sessions``."""
    sessions = (
        _get_room_motion(motion, sensors, grace)
        .filter("detected")
        .groupBy("location", F.session_window(EVENT_TIME, to_interval_string(gap)))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("detections"),
        )
    )
    return StreamingJob(
        build_append_stream("occupancy_sessions", sessions.drop("session_window"), lake)
    )


def _get_room_motion(
    readings: DataFrame, sensors: DataFrame, grace: timedelta
) -> DataFrame:
    return with_known_location(
        filter_by_kinds(filter_on_time_readings(readings, grace), MOTION), sensors
    )
