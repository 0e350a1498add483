"""Build streaming jobs by name from a live feed and the lake's sensor registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roomtide.operators.messages import decode, route, stored_readings
from roomtide.operators.validation import accepted, screen
from roomtide.schemas import READING_COLUMNS
from roomtide.session import materialize
from roomtide.sources.lake import Lake
from roomtide.streaming import alerts, ingest, messages, sustained, upserts, windows
from roomtide.streaming.runner import StreamingJob

# Jobs that consume a feed directly, keyed by the feed's source table.
FEED_JOBS = {
    "raw_readings": {
        "ingest": lambda feed, lake: ingest.ingest_job(feed, lake["sensors"], lake),
        "ingest_with_analytics": lambda feed, lake: ingest.ingest_with_analytics_job(
            feed, lake["sensors"], lake
        ),
        "quality": ingest.quality_job,
    },
    "broker_messages": {
        "fanout": lambda feed, lake: messages.fanout_job(feed, lake["sensors"], lake),
        "points": messages.point_export_job,
        "archive": messages.archive_job,
        "deduplicate": messages.deduplicate_job,
    },
    "sensor_updates": {"registry": upserts.registry_job},
    "system_metrics": {"sustained_latency": sustained.latency_job},
}

# Jobs that take the valid readings from a raw readings or broker messages feed, plus the sensor registry.
READING_JOBS = {
    "latest": upserts.latest_job,
    "location_activity": windows.location_activity_job,
    "occupancy_sessions": windows.occupancy_sessions_job,
    "occupied_heat": alerts.occupied_heat_job,
    "window_metrics": lambda readings, _, lake: windows.window_metrics_job(
        readings, lake
    ),
    "threshold_alerts": lambda readings, _, lake: alerts.threshold_alert_job(
        readings, lake
    ),
    "sustained_heat": lambda readings, _, lake: sustained.sustained_heat_job(
        readings, lake
    ),
    "offline_alerts": lambda readings, _, lake: alerts.offline_alert_job(
        readings, lake
    ),
}

JOB_NAMES = [*(name for jobs in FEED_JOBS.values() for name in jobs), *READING_JOBS]


def build_combined_job(
    job_names: Sequence[str], table: str, feed: DataFrame, lake: Lake
) -> StreamingJob:
    """Combine the named jobs into a single job that consumes a ``feed`` of ``table`` rows."""
    supported = {
        *FEED_JOBS[table],
        *(READING_JOBS if table in ("raw_readings", "broker_messages") else ()),
    }
    if unsupported := [name for name in job_names if name not in supported]:
        raise ValueError(f"{', '.join(unsupported)} cannot run on a feed of {table}")
    jobs = [
        FEED_JOBS[table][name](feed, lake)
        for name in job_names
        if name in FEED_JOBS[table]
    ]
    if reading_job_names := [name for name in job_names if name in READING_JOBS]:
        # Materialize the registry, because these streams outlive any single version of its files.
        sensors = materialize(lake["sensors"].read())
        readings = _get_valid_readings(table, feed, sensors)
        jobs += [
            READING_JOBS[name](readings, sensors, lake) for name in reading_job_names
        ]
    return StreamingJob(*[stream for job in jobs for stream in job.streams])


def _get_valid_readings(table: str, feed: DataFrame, sensors: DataFrame) -> DataFrame:
    if table == "raw_readings":
        return accepted(screen(feed, sensors)).select(*READING_COLUMNS)
    return stored_readings(route(decode(feed), sensors)).select(*READING_COLUMNS)
