"""Parse JSON sensor payloads into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import pushdown_barrier
from roomtide.functions.text import parse_iso_time
from roomtide.functions.times import valid_timestamp_or_null
from roomtide.schemas import VALUE_TYPE


def parse_payloads(df: DataFrame, include_storage_cols: bool = True) -> DataFrame:
    """Add the top-level fields of ``payload`` (JSON text or UTF-8 bytes) as columns. Malformed input never raises.

    ``well_formed``
        true if the payload is a single JSON object with no bare NaN, duplicate keys or trailing content
    ``sensor_id``, ``declared_type``
        the values of the ``sensor_id`` and ``type`` keys; null unless they are strings
    ``complete``
        true if the ``timestamp`` and ``value`` keys are present, even with null values
    ``number_value``, ``boolean_value``
        set for a JSON number and a JSON boolean respectively; both are null for quoted values

    ``include_storage_cols`` adds the two most expensive conversions, which validation alone does not need:

    ``timestamp``
        the parsed timestamp, if the field is an ISO date-time with seconds
    ``value``
        the number as written, rounded half away from zero to two decimal places, if it fits ``VALUE_TYPE``
    """
    value_type = F.col("_value_type")
    is_number = value_type.startswith("DECIMAL") | value_type.isin("BIGINT", "DOUBLE")
    fields = {
        "well_formed": F.col("_document").isNotNull(),
        "sensor_id": _get_string_field("sensor_id"),
        "declared_type": _get_string_field("type"),
        "complete": value_type.isNotNull()
        & _get_field("timestamp", "variant").isNotNull(),
        "number_value": F.when(is_number, _get_field("value", "double")),
        "boolean_value": F.when(
            value_type == "BOOLEAN", _get_field("value", "boolean")
        ),
    }
    if include_storage_cols:
        fields |= {
            "timestamp": valid_timestamp_or_null("_time"),
            "value": F.when(is_number, _get_field("value", VALUE_TYPE)),
        }
    return (
        _with_parsed_document(df)
        .withColumns(
            {
                "_value_type": _json_type("value"),
                "_time": parse_iso_time(_get_field("timestamp", "string")),
            }
        )
        .select(*df.columns, pushdown_barrier(fields))
    )


def has_valid_value() -> Column:
    """Check whether a parsed payload's value is a number or a boolean."""
    return F.col("number_value").isNotNull() | F.col("boolean_value").isNotNull()


def _with_parsed_document(df: DataFrame) -> DataFrame:
    """Add ``_document``: an array whose first element is the parsed payload, or null if the payload is malformed.

    Spark's parser ignores trailing content after the first value. To detect it, parse ``[payload, hash(payload)]``:
    the hash is the second element only if the payload is exactly one JSON value.
    """
    text = F.col("payload").cast("string")
    payload_hash = F.hash("payload")
    parsed_array = F.try_parse_json(
        F.concat(
            F.lit("["), F.try_validate_utf8(text), F.lit(","), payload_hash, F.lit("]")
        )
    )
    is_well_formed = F.btrim(text, F.lit(" \t\r\n")).startswith("{") & (
        F.try_variant_get("_sealed", "$[1]", "int") == payload_hash
    )
    return df.withColumn("_sealed", parsed_array).withColumn(
        "_document", F.when(is_well_formed, F.col("_sealed"))
    )


def _get_field(name: str, data_type: str) -> Column:
    return F.try_variant_get("_document", f"$[0].{name}", data_type)


def _json_type(name: str) -> Column:
    """Return a field's variant type: ``VOID`` for a JSON null, or null if the field is missing."""
    return F.schema_of_variant(_get_field(name, "variant"))


def _get_string_field(name: str) -> Column:
    return F.when(_json_type(name) == "STRING", _get_field(name, "string"))
