"""Strict timestamp parsing and string formatting for job output."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, as_column, first_match
from roomtide.functions.times import MINUTE, to_micros

_ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def parse_iso_time(text: ColumnLike) -> Column:
    """Parse an ISO datetime with seconds into a timestamp, or null if invalid. A missing offset means UTC.

    A plain cast would accept ``2025`` as January 1 but reject UTC offsets of more than 18 hours.
    """
    local_time = F.concat(
        F.regexp_extract(text, _ISO_TIME_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_minutes = F.when(
        sign.isin("+", "-"), minutes * F.when(sign == "-", -1).otherwise(1)
    ).otherwise(0)
    return F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * to_micros(MINUTE)
    )


def normalize_id(sensor_id: ColumnLike) -> Column:
    """Trim surrounding spaces from an id and lowercase its ASCII letters."""
    return F.translate(
        F.trim(sensor_id), string.ascii_uppercase, string.ascii_lowercase
    )


def escape(text: ColumnLike, characters: str) -> Column:
    """Escape every occurrence of ``characters`` with a backslash."""
    return F.regexp_replace(text, f"[{characters}]", r"\\$0")


def format_size(size_bytes: ColumnLike) -> Column:
    """Format a byte count, e.g. ``340 kB``, using the smallest unit that keeps the number below 10,240."""
    size = as_column(size_bytes)

    def format_in_unit(power: int) -> Column:
        return F.format_string(
            f"%d {_SIZE_UNITS[power]}", F.round(size / 1024**power).cast("bigint")
        )

    max_power = len(_SIZE_UNITS) - 1
    formatted = first_match(
        (size < 10 * 1024 ** (power + 1), format_in_unit(power))
        for power in range(max_power)
    )
    return formatted.otherwise(format_in_unit(max_power))
