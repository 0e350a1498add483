"""Column expressions that depend on the sensor kind."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, as_column, first_match
from roomtide.model import KINDS, Kinds, Limits, SensorKind
from roomtide.schemas import VALUE_TYPE


def map_by_kind(
    get_value: Callable[[SensorKind], object],
    kinds: Kinds = KINDS,
    sensor_type: ColumnLike = "sensor_type",
) -> Column:
    """Return ``get_value(kind)`` for the row's sensor kind, or null if its type is not in ``kinds``.

    When each kind is read from its own table, Catalyst constant-folds this to the matching branch, so filters
    that use it are still pushed down to the scan.
    """
    return first_match(
        (as_column(sensor_type) == kind.name, get_value(kind)) for kind in kinds
    )


def limits_by_kind(
    get_limits: Callable[[SensorKind], Limits], kinds: Kinds
) -> tuple[Column, Column]:
    """Return the lower and upper limits from ``get_limits`` for the row's sensor kind."""
    return map_by_kind(lambda kind: get_limits(kind)[0], kinds), map_by_kind(
        lambda kind: get_limits(kind)[1], kinds
    )


def classify_sensor(
    sensor_id: ColumnLike = "sensor_id", kinds: Kinds = KINDS
) -> Column:
    """Return the name of the first kind whose ``id_marker`` appears in the sensor id (case-sensitive), or null."""
    return first_match(
        (as_column(sensor_id).contains(kind.id_marker), kind.name) for kind in kinds
    )


def classify_topic(topic: ColumnLike = "topic", kinds: Kinds = KINDS) -> Column:
    return first_match((as_column(topic) == kind.topic, kind.name) for kind in kinds)


def in_valid_range(value: ColumnLike = "value", kinds: Kinds = KINDS) -> Column:
    """Check whether a value is within its kind's valid range (inclusive). Kinds without a range always pass."""
    return map_by_kind(
        lambda kind: (
            as_column(value).between(*kind.valid_range) if kind.numeric else True
        ),
        kinds,
    )


def numeric_value() -> Column:
    """Return a reading as a number: ``value`` if present, otherwise the ``detected`` motion flag as 1 or 0."""
    return F.coalesce("value", F.col("detected").cast(VALUE_TYPE))
