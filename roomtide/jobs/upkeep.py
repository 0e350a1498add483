"""Nightly maintenance of the readings table: ingest, purge, expire and compact, with row count reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import union_all
from roomtide.jobs import expiry, ingest, store
from roomtide.operators.layout import value_sum
from roomtide.session import materialize
from roomtide.sources.lake import Lake, with_month
from roomtide.sources.table import Load, Table

_PARTITION_COLUMNS = ["sensor_type", "month"]


def run_maintenance(
    raw_df: DataFrame, sensors_df: DataFrame, lake: Lake, as_of: datetime
) -> DataFrame:
    """Run the four maintenance stages on ``readings`` and return each stage's row counts per partition.

    The load id is derived from the input's content and the other stages are idempotent, so a run that fails at
    any stage is safe to retry. Raises ``RuntimeError`` if the final row counts do not reconcile with the stage counts.
    """
    table = lake["readings"]
    initial_snapshot = table.snapshot()
    row_count, checksum = raw_df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    load_id = Load(f"upkeep{checksum}", row_count)
    ingest.ingest(raw_df, sensors_df, lake, load_id)
    post_ingest_snapshot = table.snapshot()
    stage_counts = {
        "rows_loaded": _count_by_partition(table.read(of=initial_snapshot)),
        "rows_ingested": _count_by_partition(
            table.read(of=post_ingest_snapshot, skip=initial_snapshot.folders)
        ),
        "rows_purged": _delete_and_count(
            table, F.col("sensor_id").like(expiry.TEST_PATTERN)
        ),
        "rows_expired": _delete_and_count(table, expiry.is_expired(as_of)),
        "rows_compacted": _count_by_partition(with_month(store.compact(lake))),
    }
    final_snapshot = table.snapshot()

    all_counts_df = union_all(
        counts_df.withColumn("stage", F.lit(stage))
        for stage, counts_df in stage_counts.items()
    )
    retained = table.read(
        of=final_snapshot, skip=final_snapshot.appended - post_ingest_snapshot.appended
    ).groupBy(_PARTITION_COLUMNS)
    retained = retained.agg(
        F.count("*").alias("rows_kept"), value_sum().alias("value_sum")
    )
    report_df = (
        all_counts_df.groupBy(_PARTITION_COLUMNS)
        .pivot("stage", list(stage_counts))
        .sum("count")
        .join(retained, _PARTITION_COLUMNS, "full")
    )
    report_df = materialize(report_df.fillna(0))
    expected_count_expr = (
        "rows_loaded + rows_ingested - rows_purged - rows_expired - rows_compacted"
    )
    if mismatch := report_df.filter(f"{expected_count_expr} != rows_kept").first():
        raise RuntimeError(
            f"The store does not add up, perhaps because another job wrote to it meanwhile: {mismatch}"
        )
    return report_df


def _count_by_partition(df: DataFrame) -> DataFrame:
    """Count rows per partition eagerly, because a later stage may delete the underlying files."""
    return materialize(df.groupBy(_PARTITION_COLUMNS).count())


def _delete_and_count(table: Table, condition: Column) -> DataFrame:
    return expiry.delete_from_table(table, condition).select(
        *_PARTITION_COLUMNS, F.col("rows_deleted").alias("count")
    )
