"""Streaming upserts into tables with one row per sensor. Results do not depend on arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roomtide.jobs.registry import update_registry, quarantine_updates
from roomtide.operators.dashboard import latest_per_sensor, enrich_latest_with_location
from roomtide.operators.registry import get_changed_entries
from roomtide.schemas import SERIES_KEY
from roomtide.session import run_concurrently
from roomtide.sources.lake import Lake
from roomtide.sources.table import Load, Table, resolve_dataframe
from roomtide.streaming.runner import Stream, StreamingJob, with_materialized_batch


def latest_job(
    readings: DataFrame, sensors: DataFrame | Table, lake: Lake
) -> StreamingJob:
    """Upsert the latest reading of each registered sensor in a batch into ``latest_readings``."""

    def upsert_batch(batch: DataFrame, load_id: Load) -> None:
        updates = enrich_latest_with_location(batch, resolve_dataframe(sensors))
        lake["latest_readings"].create(updates.schema).update(
            lambda target: _upsert(target, updates, SERIES_KEY), load_id
        )

    return StreamingJob(
        Stream(
            "latest_readings",
            latest_per_sensor(readings),
            lake,
            with_materialized_batch(upsert_batch),
            "update",
        )
    )


def registry_job(updates: DataFrame, lake: Lake) -> StreamingJob:
    """Upsert each batch of updates into the lake's ``sensors`` table, creating it if it does not exist."""

    def upsert_batch(batch: DataFrame, _: Load) -> None:
        run_concurrently(
            lake.spark,
            lambda: quarantine_updates(batch, lake),
            lambda: update_registry(
                lake,
                lambda target: _upsert(
                    target, get_changed_entries(target, batch), ["sensor_id"]
                ),
            ),
        )

    return StreamingJob(Stream("sensors", updates, lake, upsert_batch))


def _upsert(
    target: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return target.join(updates, list(key_columns), "left_anti").unionByName(updates)
