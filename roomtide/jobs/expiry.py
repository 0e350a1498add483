"""Delete expired rows and test data from month-partitioned tables. Only affected partitions are rewritten."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true, union_all
from roomtide.functions.kinds import map_by_kind
from roomtide.functions.times import timestamp_lit
from roomtide.model import KINDS, SYSTEM_METRICS_RETENTION, Kinds
from roomtide.session import run_concurrently, materialize
from roomtide.sources.lake import Lake
from roomtide.sources.table import Table

log = logging.getLogger(__name__)

# Matches "test" followed by at least one character, since the underscore is a wildcard in LIKE patterns.
TEST_PATTERN = "test_%"
# Month-partitioned tables that contain per-sensor rows.
SENSOR_TABLES = (
    "readings",
    "points",
    "distinct_readings",
    "unified_readings",
    "window_metrics",
    "aggregated_metrics",
)


def is_expired(
    as_of: datetime, kinds: Kinds = KINDS, type_column: str = "sensor_type"
) -> Column:
    return F.col("timestamp") < map_by_kind(
        lambda kind: timestamp_lit(as_of - kind.retention), kinds, type_column
    )


def apply_retention(
    lake: Lake,
    as_of: datetime,
    kinds: Kinds = KINDS,
    system_metrics_retention: timedelta = SYSTEM_METRICS_RETENTION,
) -> DataFrame:
    """Delete readings, points and system metrics older than their retention period. See :func:`delete_rows`."""
    expiry_conditions = {
        "readings": is_expired(as_of, kinds),
        "points": is_expired(as_of, kinds, "measurement"),
        "system_metrics": F.col("timestamp")
        < timestamp_lit(as_of - system_metrics_retention),
    }
    return delete_rows(lake, expiry_conditions)


def purge_test_data(lake: Lake, pattern: str = TEST_PATTERN) -> DataFrame:
    """Delete rows whose sensor id or component matches the LIKE ``pattern``. See :func:`delete_rows`."""
    sensor_conditions = dict.fromkeys(SENSOR_TABLES, F.col("sensor_id").like(pattern))
    return delete_rows(
        lake, {**sensor_conditions, "system_metrics": F.col("component").like(pattern)}
    )


def delete_rows(lake: Lake, conditions: Mapping[str, Column]) -> DataFrame:
    """Delete the rows matching each table's condition, skipping tables that do not exist in the lake.

    Returns one row per previously non-empty ``table_name`` and ``month``, with ``rows_before`` and
    ``rows_deleted``, plus ``rows_kept`` and ``oldest_kept`` as read back after the delete.
    """

    def delete_and_report(table_name: str) -> DataFrame:
        stats_df = delete_from_table(lake[table_name], conditions[table_name])
        display_name = (
            map_by_kind(lambda kind: kind.table)
            if "sensor_type" in stats_df.columns
            else F.lit(table_name)
        )
        count_aggs = [
            F.sum(column).alias(column)
            for column in ("rows_before", "rows_deleted", "rows_kept")
        ]
        by_month = stats_df.groupBy(display_name.alias("table_name"), "month")
        return by_month.agg(*count_aggs, F.min("oldest_kept").alias("oldest_kept"))

    delete_tasks = [
        partial(delete_and_report, table_name)
        for table_name in conditions
        if lake[table_name].exists()
    ]
    return union_all(run_concurrently(lake.spark, *delete_tasks))


def delete_from_table(table: Table, condition: Column) -> DataFrame:
    """Atomically delete matching rows and return per-partition counts. Only rewritten partitions are read back."""
    partition_cols = list(table.partition_by)
    should_delete = is_true(condition)
    snapshot = table.snapshot()
    retained_aggs = F.count("*").alias("rows_kept"), F.min("timestamp").alias(
        "oldest_kept"
    )
    count_aggs = F.count("*").alias("rows_before"), F.count_if(should_delete).alias(
        "rows_deleted"
    )
    before_df = materialize(
        table.read(of=snapshot).groupBy(partition_cols).agg(*count_aggs, *retained_aggs)
    )
    # Collects at most one row per partition to the driver.
    affected_partitions = {
        tuple(row[name] for name in partition_cols): row
        for row in before_df.filter("rows_deleted > 0").collect()
    }
    if not affected_partitions:
        return before_df
    partitions_to_rewrite = [
        partition
        for partition, row in affected_partitions.items()
        if row.rows_deleted < row.rows_before
    ]
    table.replace(
        table.read(partitions_to_rewrite, snapshot).filter(~should_delete),
        affected_partitions,
        snapshot,
    )
    table.vacuum()
    if unused_folders := table.unused_folders():
        size_bytes = sum(map(table.folder.size, unused_folders))
        log.warning(
            "%d unused folders of %d bytes are left in %s to be deleted",
            len(unused_folders),
            size_bytes,
            table.folder.path,
        )
    new_snapshot = table.snapshot()
    after_df = (
        table.read(partitions_to_rewrite, new_snapshot, skip=new_snapshot.appended)
        .groupBy(partition_cols)
        .agg(*retained_aggs)
    )
    affected_df = (
        before_df.filter("rows_deleted > 0")
        .drop("rows_kept", "oldest_kept")
        .join(after_df, partition_cols, "left")
    )
    return before_df.filter("rows_deleted = 0").unionByName(
        affected_df.fillna({"rows_kept": 0})
    )
