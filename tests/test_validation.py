"""Tests for parsing and validating raw readings. All payloads are synthetic, and many are deliberately malformed."""

from datetime import UTC, datetime

from roomtide.functions.text import parse_iso_time
from roomtide.operators.payloads import parse_payloads
from tests.builders import NOON, after_noon, make_df, make_payload, raw_readings, values


def test_numbers_are_rounded_from_exact_decimal_text():
    expected = {
        "22.345": 22.35,
        "22.344999999999999": 22.34,
        "2.2345e1": 22.35,
        "-0.005": -0.01,
        "999.995": None,
    }
    expected |= dict.fromkeys(["1e999", "9" * 50, "true"])
    parsed_df = parse_payloads(
        raw_readings(*[f'{{"value": {text}}}' for text in expected])
    )
    assert values(parsed_df, "value", by="reading_id") == list(expected.values())


def test_timestamps_are_parsed_strictly():
    expected = {
        "2025-02-10T12:00:00": NOON,
        "2025-02-10 12:00:00.5Z": after_noon(seconds=0.5),
        "2025-02-10T17:30:00+05:30": NOON,
        "2025-02-09T12:01:00-23:59": NOON,
        "2024-02-29T00:00:00": datetime(2024, 2, 29, tzinfo=UTC),
        **dict.fromkeys(
            [
                "2025",
                "2025-02-10",
                "2025-02-10T12:00",
                "2025-02-29T00:00:00",
                "2025-02-10T24:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-02-10T12:00:00\n",
                "2025-02-10T12:00:00+24:00",
                "2025-02-10T12:00:00.1234567",
            ]
        ),
    }
    input_df = make_df("text string", [(text,) for text in expected])
    assert dict(values(input_df.withColumn("time", parse_iso_time("text")))) == expected
