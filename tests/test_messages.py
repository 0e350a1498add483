"""Test Kafka record conversion and consumer options. All payloads are synthetic."""

import re

import pyarrow as pa
import pytest

from roomtide import schemas
from roomtide.plans import sql
from roomtide.sources import broker
from tests.builders import NOON, broker_messages, make_df, make_payload, values

LINE_PROTOCOL_PATTERN = re.compile(
    r"((?:\\.|[^, ])+),sensor_id=((?:\\.|[^, =])+) value=(\S+) (-?\d+)"
)


def test_kafka_records_are_converted_to_broker_messages_schema():
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = broker.to_broker_messages(
        make_df(kafka_schema, [(None, b"{}", "motion_data", 2, 7, NOON)])
    )
    assert (
        messages_df.dtypes
        == make_df(schemas.TABLE_SCHEMAS["broker_messages"], []).dtypes
    )
    assert values(messages_df) == [(7, "motion_data", 2, NOON, b"{}")]


def test_new_consumer_reads_all_topics_from_earliest_offset():
    options = broker.build_kafka_options("localhost:9092", 500)
    assert options["maxOffsetsPerTrigger"] == "500"
    assert options["subscribe"] == "temperature_data,humidity_data,motion_data"
    assert options["startingOffsets"] == "earliest"
