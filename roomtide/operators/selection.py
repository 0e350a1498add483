"""Filter readings by time, kind, sensor, id and validity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.kinds import in_valid_range
from roomtide.functions.times import MICROSECOND, timestamp_lit, format_datetime_month
from roomtide.model import KINDS, Kinds, SensorKind


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time: str = "timestamp",
) -> DataFrame:
    """Return rows with ``start <= time < end``. Both bounds are optional.

    Spark cannot prune month partitions from a timestamp filter, so a matching filter on ``month`` is added
    when that column is present.
    """
    has_month_col = "month" in df.columns
    if start is not None:
        df = df.filter(F.col(time) >= timestamp_lit(start))
        if has_month_col:
            df = df.filter(F.col("month") >= format_datetime_month(start))
    if end is not None:
        df = df.filter(F.col(time) < timestamp_lit(end))
        if has_month_col:
            df = df.filter(F.col("month") <= format_datetime_month(end - MICROSECOND))
    return df


def filter_after(df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return rows strictly later than ``timestamp``."""
    return filter_time_range(df, timestamp + MICROSECOND)


def filter_at_time(df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return rows that match ``timestamp`` to the microsecond."""
    return filter_time_range(df, timestamp, timestamp + MICROSECOND)


def filter_by_kinds(df: DataFrame, *kinds: SensorKind) -> DataFrame:
    return df.filter(F.col("sensor_type").isin([kind.name for kind in kinds]))


def filter_by_sensor(df: DataFrame, sensor_id: str) -> DataFrame:
    return df.filter(F.col("sensor_id") == sensor_id)


def filter_by_id(df: DataFrame, row_id: int | None = None) -> DataFrame:
    """Return the row with id ``row_id``, or the most recently inserted row if no id is given."""
    if row_id is None:
        return df.orderBy(F.desc("id")).limit(1)
    return df.filter(F.col("id") == row_id)


def drop_null_sensor_ids(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``sensor_id``."""
    return readings.filter(F.col("sensor_id").isNotNull())


def plausible(readings: DataFrame, kinds: Kinds = KINDS) -> DataFrame:
    """Return readings that have a sensor id and are in their kind's valid range, excluding error codes like 999.99."""
    return drop_null_sensor_ids(readings).filter(in_valid_range(kinds=kinds))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation shuffles one row per key from each task."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)
