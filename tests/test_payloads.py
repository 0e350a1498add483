"""Fuzz-test payload parsing against Python's standard library parsers, using randomly corrupted synthetic payloads."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from roomtide.functions.times import to_utc
from roomtide.operators.payloads import parse_payloads
from tests.builders import broker_messages, make_payload, values

FIELDS = (
    "well_formed",
    "sensor_id",
    "complete",
    "number_value",
    "boolean_value",
    "timestamp",
    "value",
)
ISO_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)
FUZZ_BYTES = [
    bytes([byte]) for byte in b'0123456789+-.eETZ:,"\\/{}[] \t\n\0\x0c\xff'
] + [b"", b"", "\u00a0".encode()]


def make_corrupted_payload(rng: Random) -> bytes:
    timestamp = rng.choice(
        [
            "2024-02-29T23:59:59.123456+05:30",
            "2025-12-31 00:00:00Z",
            "2025-04-30T12:00:00",
        ]
    )
    payload = make_payload(
        "t",
        rng.choice([22.345, -999.994, 30, True]),
        timestamp=timestamp,
        extra=[{}, None],
    ).encode()
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(payload))
        payload = (
            payload[:position]
            + rng.choice(FUZZ_BYTES)
            + payload[position + rng.randint(0, 1) :]
        )
    return payload


def reference_parse_payload(payload: bytes) -> tuple:
    try:
        document = json.loads(payload.decode(), parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return (False, None, False, None, None, None, None)
    sensor_id = document.get("sensor_id")
    value = document.get("value")
    number = value if isinstance(value, Decimal) else None
    fits_decimal = number is not None and abs(number) < Decimal("999.995")
    return (
        True,
        sensor_id if isinstance(sensor_id, str) else None,
        "timestamp" in document and "value" in document,
        None if number is None else float(number),
        value if isinstance(value, bool) else None,
        reference_parse_timestamp(str(document.get("timestamp"))),
        (
            float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))
            if fits_decimal
            else None
        ),
    )


def reference_parse_timestamp(text: str) -> datetime | None:
    try:
        return (
            to_utc(datetime.fromisoformat(text))
            if ISO_TIME_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None


def test_spark_parser_matches_python_reference():
    rng = Random(4)
    payloads = [make_corrupted_payload(rng) for _ in range(20_000)]
    actual = values(
        parse_payloads(broker_messages(*payloads).repartition(4)),
        *FIELDS,
        by="offset_no",
    )
    assert [
        (payload, fields)
        for payload, fields in zip(payloads, actual, strict=True)
        if fields != reference_parse_payload(payload)
    ] == []
    assert 0.2 < sum(fields[0] for fields in actual) / len(payloads) < 0.8
