"""Jobs that write the sensor registry. A failed job leaves the previous registry in place."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from roomtide.operators.registry import (
    merge_updates,
    refused_updates,
    with_update_metadata,
)
from roomtide.schemas import TABLE_SCHEMAS
from roomtide.session import run_concurrently
from roomtide.sources.dataset import read_lake_table
from roomtide.sources.lake import Lake


def update_registry(
    lake: Lake,
    transform: Callable[[DataFrame], DataFrame],
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the registry, or to ``initial_df`` if none exists yet, then commit and return the result.

    All writers use this function so that none drops the metadata of applied updates or overwrites another's change.
    """
    if initial_df is not None and not lake["sensors"].exists():
        lake["sensors"].replace(transform(with_update_metadata(initial_df)))
    else:
        lake["sensors"].create(TABLE_SCHEMAS["sensors"]).update(
            lambda sensors_df: transform(with_update_metadata(sensors_df))
        )
    return read_lake_table(lake, "sensors")


def upsert_sensors(
    initial_df: DataFrame, updates_df: DataFrame, lake: Lake, as_of: datetime
) -> DataFrame:
    """Upsert valid updates into the registry via :func:`update_registry` and quarantine invalid ones."""
    _, registry_df = run_concurrently(
        lake.spark,
        lambda: quarantine_updates(updates_df, lake),
        lambda: update_registry(
            lake,
            lambda sensors_df: merge_updates(sensors_df, updates_df, as_of),
            initial_df,
        ),
    )
    return registry_df


def quarantine_updates(updates_df: DataFrame, lake: Lake) -> None:
    """Append invalid updates to ``refused_updates``, skipping any whose ``update_id`` is already quarantined."""
    rejected_df = refused_updates(updates_df)
    quarantine_table = lake["refused_updates"].create(rejected_df.schema)
    quarantine_table.append(
        rejected_df.join(quarantine_table.read(), "update_id", "left_anti")
    )
