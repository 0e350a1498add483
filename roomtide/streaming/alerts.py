"""Streaming alerts for threshold breaches, high temperatures in occupied rooms, and offline sensors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.functions.times import (
    MINUTE,
    floor_time,
    timestamp_lit,
    period_index,
    shift_timestamp,
)
from roomtide.model import CLIMATE, MOTION, TEMPERATURE, Kinds
from roomtide.operators.alerts import threshold_alerts
from roomtide.operators.locations import with_known_location
from roomtide.operators.registry import OFFLINE_THRESHOLD
from roomtide.operators.selection import drop_null_sensor_ids, filter_by_kinds
from roomtide.session import cached
from roomtide.sources.lake import Lake
from roomtide.streaming.clock import GRACE_PERIOD, is_on_time, arrival_time
from roomtide.streaming.pending import StatefulBatch, build_stateful_stream
from roomtide.streaming.runner import StreamingJob, build_append_stream

_OFFLINE_ALERT_SCHEMA = "sensor_id string, last_seen timestamp, alert_at timestamp"


def threshold_alert_job(
    readings: DataFrame, lake: Lake, kinds: Kinds = CLIMATE
) -> StreamingJob:
    """Append readings that breach a threshold to ``threshold_alerts`` as they arrive, including late readings."""
    return StreamingJob(
        build_append_stream("threshold_alerts", threshold_alerts(readings, kinds), lake)
    )


def occupied_heat_job(
    readings: DataFrame,
    sensors: DataFrame,
    lake: Lake,
    above: float = TEMPERATURE.alert_limits[1],
    within: timedelta = 10 * MINUTE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingJob:
    """Append high temperatures to ``occupied_heat`` if motion was detected in the room up to ``within`` earlier.

    ``readings`` contains temperature and motion readings in arrival order. Each room's detections are reduced to the
    first and last per period of length ``within``, which is enough to determine a match. They are joined to the high
    temperature readings of the same period and the next, once the watermark has passed those readings' period.
    """
    is_hot = F.col("value") > above
    period = period_index("timestamp", within).alias("period")
    columns = ["id", "sensor_id", "location", "timestamp", "value"]

    def prepare_readings(df: DataFrame) -> DataFrame:
        relevant = filter_by_kinds(
            df.filter(is_on_time(grace)), TEMPERATURE, MOTION
        ).filter(F.col("detected") | is_hot)
        return with_known_location(relevant, sensors).select(*columns, "detected")

    def process_batch(batch: StatefulBatch) -> None:
        with cached(batch.pending.unionByName(batch.fresh)) as df:
            bounds = F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
            motion_spans = (
                df.filter("detected").groupBy("location", period).agg(*bounds)
            )
            join_period = F.explode(F.array("period", F.col("period") + 1)).alias(
                "reach"
            )
            occupancy = motion_spans.select(
                F.col("location").alias("room"), join_period, "first", "last"
            )
            join_condition = [
                F.col("location") == F.col("room"),
                F.col("period") == F.col("reach"),
                F.col("timestamp").between(
                    F.col("first"), shift_timestamp("last", within)
                ),
            ]
            is_closed = batch.is_final(
                shift_timestamp(floor_time("timestamp", within), within)
            )
            matched = (
                df.filter(is_hot & is_closed)
                .select(*columns, period)
                .join(occupancy, join_condition, "left_semi")
            )
            lake["occupied_heat"].append(matched.select(*columns), batch.load)

            recent_spans = motion_spans.filter(
                ~batch.is_final(shift_timestamp(floor_time("last", within), 2 * within))
            )
            detection_time = F.explode(F.array("first", "last")).alias("timestamp")
            detections = recent_spans.select(
                "location", detection_time, F.lit(True).alias("detected")
            )
            pending_readings = df.filter(is_hot & ~is_closed).select(*columns)
            batch.leave(
                pending_readings.unionByName(detections, allowMissingColumns=True)
            )

    return StreamingJob(
        build_stateful_stream(
            "occupied_heat",
            readings,
            lake,
            arrival_time(),
            grace,
            prepare_readings,
            process_batch,
        )
    )


def offline_alert_job(
    readings: DataFrame,
    lake: Lake,
    offline_threshold: timedelta = OFFLINE_THRESHOLD,
    grace: timedelta = GRACE_PERIOD,
    until: datetime = datetime.max,
) -> StreamingJob:
    """Raise an alert when a sensor goes offline, and record its recovery; see :func:`offline_alerts`.

    Each sensor's readings are reduced to the first and last per period of length ``offline_threshold``, since no gap
    within a period is long enough to trigger an alert. Alerts and recoveries are written once the watermark passes
    them. Other sensors advance the watermark, so an alert does not wait for the offline sensor to report again. No
    alert is raised for a time after ``until``.
    """
    open_table = lake["offline_alerts/open"].create(_OFFLINE_ALERT_SCHEMA)
    ended_table = lake["offline_alerts/ended"]
    # Each window partition is bounded: a sensor has at most one row per period.
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_seen")
    alert_columns = {
        "alert_at": shift_timestamp("last_seen", offline_threshold),
        "back_at": F.lead("first_seen").over(sensor_window),
    }

    def to_seen_intervals(df: DataFrame) -> DataFrame:
        valid_df = drop_null_sensor_ids(df.filter(is_on_time(grace)))
        return valid_df.select(
            "sensor_id",
            *[F.col("timestamp").alias(name) for name in ("first_seen", "last_seen")]
        )

    def process_batch(batch: StatefulBatch) -> None:
        periods = (
            batch.pending.unionByName(
                batch.fresh.filter(~batch.was_final(alert_columns["alert_at"]))
            )
            .groupBy(
                "sensor_id",
                period_index("first_seen", offline_threshold).alias("period"),
            )
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        is_due = batch.is_final("alert_at") & (
            F.col("alert_at") <= timestamp_lit(until)
        )
        is_alert = is_due & ~is_true(F.col("back_at") <= F.col("alert_at"))
        is_recovered = batch.is_final("back_at")
        with cached(
            periods.withColumns(alert_columns).filter(is_alert | ~is_recovered)
        ) as candidates:
            alerts = candidates.filter(is_alert).select(
                "sensor_id", "last_seen", *alert_columns
            )
            ended_table.append(alerts.filter(is_recovered), batch.load)
            open_table.replace(
                alerts.filter(~is_recovered).drop("back_at"), load=batch.load
            )
            batch.leave(candidates.filter(~is_recovered).select(*batch.fresh.columns))

    heartbeats = readings.select("sensor_id", "timestamp", "created_at")
    return StreamingJob(
        build_stateful_stream(
            "offline_alerts",
            heartbeats,
            lake,
            arrival_time(),
            grace,
            to_seen_intervals,
            process_batch,
        )
    )


def offline_alerts(lake: Lake) -> DataFrame:
    """Return all offline alerts. ``back_at`` is the sensor's recovery time, or null if the alert is still open."""
    return (
        lake["offline_alerts/ended"]
        .read()
        .unionByName(lake["offline_alerts/open"].read(), allowMissingColumns=True)
    )
