"""Helpers for building small test DataFrames and collecting results as plain Python values."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide import TEMPERATURE, SensorKind, schemas
from roomtide.sources.dataset import to_readings

NOON = datetime(2025, 2, 10, 12, tzinfo=UTC)


def after_noon(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from noon UTC on 10 February 2025."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(ddl: str, rows: Iterable[tuple], zoned: bool = True) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl), timestamp_utc=zoned)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schemas.TABLE_SCHEMAS.get(schema, schema), rows)
    )


def readings(
    rows: Iterable[tuple], kind: SensorKind = TEMPERATURE, first_id: int = 1
) -> DataFrame:
    """Create readings from ``(sensor_id, time, value[, arrival_time])`` tuples, with sequential IDs in input order."""
    records = [
        (
            reading_id,
            sensor_id,
            Decimal(str(value)) if kind.numeric else value,
            time,
            *(arrival or [time]),
        )
        for reading_id, (sensor_id, time, value, *arrival) in enumerate(rows, first_id)
    ]
    return to_readings(make_df(kind.table, records), kind)


def make_registry(**locations: str | None) -> DataFrame:
    return make_df(
        "sensors",
        [
            (sensor_id, "any", room, "active", None, NOON, NOON)
            for sensor_id, room in locations.items()
        ],
    )


def make_payload(
    sensor_id: object = "temp_sensor_1",
    value: object = 23.5,
    without: str = "",
    **fields: object
) -> str:
    """Return the JSON payload of a synthetic reading, omitting the field named by ``without``."""
    payload = {
        "sensor_id": sensor_id,
        "type": "temperature",
        "timestamp": NOON,
        "value": value,
        **fields,
    }
    return json.dumps(
        {k: v for k, v in payload.items() if k != without}, default=datetime.isoformat
    )


def raw_readings(
    *payloads: str | None, first_id: int = 1, received_at: datetime = NOON
) -> DataFrame:
    return make_df(
        "raw_readings",
        [
            (row_id, 1, received_at, payload)
            for row_id, payload in enumerate(payloads, first_id)
        ],
    )


def broker_messages(
    *payloads: str | bytes, first_offset: int = 0, received_at: datetime = NOON
) -> DataFrame:
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    records = [
        (offset, "temperature_data", 0, received_at, data)
        for offset, data in enumerate(encoded, first_offset)
    ]
    return make_df("broker_messages", records)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as a list of values, or several as a list of tuples.

    Rows are sorted by the ``by`` column if given, otherwise by the selected columns. Decimals are converted to floats.
    """
    columns = columns or tuple(df.columns)
    table = df.orderBy(*([by] if by else columns)).select(*columns).toArrow()
    rows = [
        tuple(float(x) if isinstance(x, Decimal) else x for x in row.values())
        for row in table.to_pylist()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_input_files(df: DataFrame) -> list[str]:
    """Return the distinct source files of the rows in ``df``."""
    return values(df.selectExpr("input_file_name() AS file").distinct())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
