"""Streaming jobs run against replayed historical data.

Each plan replays its input tables in arrival order, stops and restarts the job between chunks, and returns the
job's output from the lake. Rerunning a plan on the same lake resumes from where it stopped.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.jobs.summaries import read_window_metrics
from roomtide.jobs.transfer import messages_in_database
from roomtide.model import CLIMATE, MOTION, TEMPERATURE
from roomtide.operators.alerts import HIGH_TEMPERATURE_RULE, SYSTEM_LATENCY_RULE
from roomtide.operators.health import reports_at_stops
from roomtide.operators.messages import parse_points
from roomtide.plans.context import REPORT_TIME, init_job_context
from roomtide.sources.database import Database
from roomtide.streaming import alerts, ingest, messages, sustained, upserts, windows
from roomtide.streaming.feed import Replay, replay_readings

RESTART_TIME = datetime(2025, 2, 27, tzinfo=UTC)


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run streaming ingestion and return each reading's outcome from the readings and quarantine tables.

    Every reading is either stored or quarantined exactly once, regardless of late arrival or job restarts.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["raw_readings"], "received_at")
    feed.play(
        lake,
        "ingest_readings",
        lambda raw: ingest.ingest_job(raw, data["sensors"], lake),
    )
    stored_df = (
        lake["readings"]
        .read()
        .withColumns({"reading_id": F.col("id"), "reason": F.lit("stored")})
    )
    columns = [
        "reading_id",
        "batch_id",
        "sensor_type",
        F.col("reason").alias("outcome"),
    ]
    return stored_df.select(*columns).unionByName(
        lake["quarantine"].read().select(*columns)
    )


def stream_ingest_with_analytics(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run ingestion, five-minute window aggregation and monitoring together, and return the metrics table.

    A reading is included in its window only if it was received before the window ended. Late readings are still
    stored.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["raw_readings"], "received_at", end_column="received_at")
    feed.play(
        lake,
        "ingest_with_analytics",
        lambda raw: ingest.ingest_with_analytics_job(raw, data["sensors"], lake),
    )
    return read_window_metrics(lake)


def stream_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    restart_at: datetime = RESTART_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run monitored ingestion with a restart at ``restart_at``, and return the report written at each shutdown.

    Performance metrics cover the run's last 100 batches. Quality and partition metrics cover all runs so far.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["raw_readings"], "received_at", restart_at=restart_at)
    sensors = data["sensors"]
    feed.play(
        lake,
        "monitored_ingest",
        lambda raw: ingest.ingest_job(raw, sensors, lake, monitor=ingest.Monitor(lake)),
    )
    return reports_at_stops(lake["pipeline_metrics"].read())


def stream_quality(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Maintain data quality counters per sensor type and return their final values."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["raw_readings"], "received_at")
    feed.play(lake, "quality", lambda raw: ingest.quality_job(raw, lake))
    return lake["quality_counts"].read()


def stream_message_fanout(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Fan out each broker message to the table and time-series sinks, and return a per-message audit.

    ``table_rows`` and ``points`` count the message's records in the two sinks, showing that redeliveries and
    replays created no duplicates.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["broker_messages"], "received_at")
    feed.play(
        lake,
        "message_fanout",
        lambda msg_df: messages.fanout_job(msg_df, data["sensors"], lake),
    )
    return messages.fanout_audit(lake)


def stream_database_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Write each valid broker message exactly once to its relational database table, and return those tables.

    ``database`` defaults to an embedded database in the lake, which is only accessible in local mode.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    database = database or Database.embedded(spark, lake.folder / "database")
    feed = Replay(data["broker_messages"], "received_at")
    feed.play(
        lake,
        "database_sink",
        lambda msg_df: messages.database_job(msg_df, data["sensors"], database, lake),
    )
    return messages_in_database(spark, database)


def stream_point_export(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Export broker messages to line-protocol text files as they arrive, and return the exported points."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["broker_messages"], "received_at")
    feed.play(
        lake, "point_export", lambda msg_df: messages.point_export_job(msg_df, lake)
    )
    return parse_points(lake["point_lines"].read())


def stream_message_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    restart_at: datetime = RESTART_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the message archiver three times and return the offsets consumed by each run.

    The first run stops at ``restart_at`` and the second at the end of the input. Each message is consumed exactly
    once, so the third run is empty. ``skipped_offsets`` counts the offsets missing from a run's range.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["broker_messages"], "received_at", restart_at=restart_at)
    feed.play(
        lake,
        "message_resume",
        lambda msg_df: messages.archive_job(msg_df, lake),
        idle_runs=1,
    )
    return messages.consumed_offsets(lake)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered and resent broker messages, and return the distinct readings.

    The deduplication key is sensor, type, timestamp and value. Topic and offset are ignored.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["broker_messages"], "received_at")
    feed.play(
        lake, "deduplicate", lambda msg_df: messages.deduplicate_job(msg_df, lake)
    )
    return lake["distinct_readings"].read().drop("month")


def stream_registry_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert sensor updates into the registry as they arrive, and return the final registry.

    An out-of-order update never overwrites a newer one.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    sensors = data["sensors"]
    if not lake["sensors"].exists():
        lake["sensors"].replace(sensors)
    # Updates arrive in update_id order, which differs from submission order.
    feed = Replay(data["sensor_updates"], "update_id")
    feed.play(
        lake, "registry_upsert", lambda updates: upserts.registry_job(updates, lake)
    )
    return lake["sensors"].read().select(*sensors.columns)


def stream_latest(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Maintain and return a table of the latest reading for each sensor.

    Dashboards can poll this small table instead of scanning the full history.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings())
    feed.play(
        lake,
        "latest",
        lambda readings: upserts.latest_job(readings, data["sensors"], lake),
    )
    return lake["latest_readings"].read()


def stream_window_metrics(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute and return five-minute window metrics, with a ten-minute watermark for late data."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings())
    feed.play(
        lake,
        "window_metrics",
        lambda readings: windows.window_metrics_job(readings, lake),
    )
    return read_window_metrics(lake)


def stream_location_activity(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return motion activity per room over a one-hour window that slides every 15 minutes."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings(MOTION))
    feed.play(
        lake,
        "location_activity",
        lambda motion: windows.location_activity_job(motion, data["sensors"], lake),
    )
    return lake["location_activity"].read()


def stream_occupancy_sessions(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the occupancy sessions for each room.

    Motion detections are grouped into session windows with a 30-minute inactivity gap.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings(MOTION))
    feed.play(
        lake,
        "occupancy_sessions",
        lambda motion: windows.occupancy_sessions_job(motion, data["sensors"], lake),
    )
    return lake["occupancy_sessions"].read()


def stream_occupied_heat(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return high temperature readings from occupied rooms, which indicate a need for cooling or ventilation.

    A reading qualifies if it is above 28 degrees and the room had motion in the preceding ten minutes.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings(TEMPERATURE, MOTION))
    feed.play(
        lake,
        "occupied_heat",
        lambda readings: alerts.occupied_heat_job(readings, data["sensors"], lake),
    )
    return lake["occupied_heat"].read()


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Log climate readings that breach their low or high threshold as they arrive, and return the alert log."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings(*CLIMATE))
    feed.play(
        lake,
        "threshold_alerts",
        lambda readings: alerts.threshold_alert_job(readings, lake),
    )
    return lake["threshold_alerts"].read()


def stream_sustained_heat(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the log of fired and resolved high-temperature alerts for each sensor.

    An alert fires once the temperature has been high for five minutes, without waiting for the breach to end.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings(TEMPERATURE))
    feed.play(
        lake,
        "sustained_heat",
        lambda readings: sustained.sustained_heat_job(readings, lake),
    )
    return lake[f"alerts/{HIGH_TEMPERATURE_RULE.name}"].read()


def stream_sustained_latency(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the log of fired and resolved latency alerts for each service component.

    An alert fires once latency has stayed above one second for two minutes.
    """
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = Replay(data["system_metrics"], "timestamp", end_column="timestamp")
    feed.play(
        lake, "sustained_latency", lambda metrics: sustained.latency_job(metrics, lake)
    )
    return lake[f"alerts/{SYSTEM_LATENCY_RULE.name}"].read()


def stream_offline_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return alerts raised up to ``as_of`` for sensors with no readings for three hours, with recovery times."""
    data, lake = init_job_context(spark, data_dir, lake_dir)
    feed = replay_readings(data.readings())
    feed.play(
        lake,
        "offline_alerts",
        lambda readings: alerts.offline_alert_job(readings, lake, until=as_of),
    )
    return alerts.offline_alerts(lake)
