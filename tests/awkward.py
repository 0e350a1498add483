"""Small synthetic test tables in which nearly every row is an edge case.

Timestamps and values fall on, just before and just after the library's thresholds. The data is skewed: one sensor
accounts for a third of each table, and many of its rows are duplicates of a single reading.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from roomtide import schemas
from roomtide.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tests.builders import make_arrow_table

NOW = datetime(2025, 2, 28, 18, 30)
ZERO_DURATION = timedelta(0)
BOUNDARY_TIMES = [
    *[
        NOW - lookback
        for lookback in (
            ZERO_DURATION,
            5 * MINUTE,
            HOUR,
            3 * HOUR,
            DAY,
            7 * DAY,
            30 * DAY,
        )
    ],
    *[
        datetime(2025, month, day)
        for month, day in ((1, 1), (2, 1), (2, 22), (2, 27), (2, 28), (3, 1))
    ],
    datetime(2024, 12, 1),
]
TIME_STEPS = [
    ZERO_DURATION,
    MICROSECOND,
    *[n * MINUTE for n in (1, 1, 2, 5, 5, 10, 10, 30, 60)],
    3 * HOUR,
]
ARRIVAL_DELAYS = [
    ZERO_DURATION,
    ZERO_DURATION,
    SECOND,
    SECOND + MICROSECOND,
    5 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICROSECOND,
    -5 * HOUR,
    DAY,
]

ROOMS = {
    "1000": "house/hall",
    "2": "",
    "2b": "",
    "3": None,
    "4": "House/Hall ",
    "5": "süd/küche",
}
EDGE_CASE_IDS = [
    "",
    "test",
    "test_temp_sensor",
    "testbed-motion_sensor",
    "Test_a",
    "\U0001f321temp_sensor",
    "Ｔ a,b=c",
]
UNREGISTERED_IDS = [
    None,
    "temp_sensor_9",
    " temp_sensor_2",
    "HUMIDITY_SENSOR_2",
    "motion_sensor_9+temp_sensor",
]
SENSOR_ID_PREFIXES = {
    "temperature": "temp_sensor_",
    "humidity": "humidity_sensor_",
    "motion": "motion_sensor_",
}
BOUNDARY_VALUES = {
    "temperature": "-999.99 -0.01 14.99 15 17.99 18 19.5 19.95 21 21.01 24.9 28 28.01 30 30.01 31.5 999.99",
    "humidity": "-40 29.99 30 34.99 35 43.19 43.2 50 50.01 56.4 65 65.01 70 70.01",
}

# Deliberately corrupted JSON: replacement values for a single field, and templates that corrupt a whole payload.
EDGE_CASE_FIELDS = [
    *[
        "null",
        "true",
        "7",
        "NaN",
        "[1]",
        '{"value": 1}',
        '{"a": 1, "a": 2}',
        '"23.5"',
        '""',
        '"co2"',
        '"a\\\\b"',
    ],
    *[
        "30.004",
        "2.2345e1",
        "-0.0",
        "999.994",
        "999.995",
        "1e30",
        '"2025"',
        '"2025-02-30T00:00:00"',
    ],
    *[
        '"2025-02-28T24:00:00"',
        '"2025-02-28T18:00"',
        '"1969-12-31 23:59:59.5"',
        '"2025-02-28T18:00:00.1234567"',
    ],
]
PAYLOAD_TEMPLATES = ["", "[{}]", "{} x", "{}]", "{},1", "\n {} \n", "{0}{0}"]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, []), zoned=False),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "sensors": _generate_sensors(rng),
        "sensor_updates": _generate_updates(rng),
        "raw_readings": _generate_raw_readings(rng),
        "broker_messages": _generate_messages(rng),
        "temperature_readings": _generate_readings(rng, "temperature"),
        "humidity_readings": _generate_readings(rng, "humidity"),
        "motion_events": _generate_readings(rng, "motion"),
        "batch_log": _generate_batches(rng),
        "system_metrics": _generate_probes(rng),
        "sensor_inspections": _generate_inspections(rng),
        "alert_rules": _generate_rules(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_burst_times(rng: Random, length: int) -> Iterator[datetime]:
    time = rng.choice(BOUNDARY_TIMES) - rng.choice(
        [ZERO_DURATION, MICROSECOND, 10 * MINUTE, HOUR, 5 * HOUR, 26 * HOUR]
    )
    steps = rng.sample(TIME_STEPS, 3)
    for _ in range(length):
        yield time
        time += rng.choice(steps)


def _random_sensor_id(rng: Random, kind: str) -> str | None:
    registered_ids = [SENSOR_ID_PREFIXES[kind] + suffix for suffix in ROOMS]
    return rng.choice(
        rng.choice(
            [
                registered_ids[:1],
                registered_ids,
                registered_ids + EDGE_CASE_IDS + UNREGISTERED_IDS,
            ]
        )
    )


def _generate_sensors(rng: Random) -> list[tuple]:
    sensors = [
        (prefix + suffix, kind, room)
        for kind, prefix in SENSOR_ID_PREFIXES.items()
        for suffix, room in ROOMS.items()
    ]
    sensors += [
        (sensor_id, rng.choice([*SENSOR_ID_PREFIXES, "co2"]), "unassigned")
        for sensor_id in [*EDGE_CASE_IDS, "never_reports"]
    ]
    statuses = ["active", "active", "active", "Active", None]
    times = [None, NOW, NOW + DAY, NOW - 40 * DAY]
    return [
        (*sensor, rng.choice(statuses), *rng.choices(times, k=3)) for sensor in sensors
    ]


def _generate_updates(rng: Random) -> list[tuple]:
    updates = [
        (
            update_id,
            rng.choice(
                [_random_sensor_id(rng, rng.choice([*SENSOR_ID_PREFIXES]))] * 8
                + ["ü" * 50, "x" * 51]
            ),
            rng.choice(
                [*SENSOR_ID_PREFIXES, *SENSOR_ID_PREFIXES, None, "t" * 20, "t" * 21]
            ),
            rng.choice([*ROOMS.values(), "ü" * 100, "x" * 101]),
            next(_generate_burst_times(rng, 1)),
        )
        for update_id in range(200)
    ]
    return updates + rng.choices(updates, k=40)


def _generate_readings(rng: Random, kind: str) -> list[tuple]:
    levels = (
        [Decimal(level) for level in BOUNDARY_VALUES[kind].split()]
        if kind in BOUNDARY_VALUES
        else [True, False, False]
    )
    rows = []
    for _ in range(120):
        sensor_id = _random_sensor_id(rng, kind)
        value = rng.choice(levels)
        change_probability = rng.choice([0.05, 0.3, 0.9])
        for time in _generate_burst_times(rng, rng.randint(1, 30)):
            value = rng.choice(levels) if rng.random() < change_probability else value
            rows.append(
                (
                    sensor_id,
                    value,
                    time,
                    rng.choice([None, *[time + delay for delay in ARRIVAL_DELAYS]]),
                )
            )
    rows += [
        (SENSOR_ID_PREFIXES[kind] + "1000", levels[-2], NOW - MINUTE, NOW - MINUTE)
    ] * 150
    rows.append(
        (
            SENSOR_ID_PREFIXES[kind] + "2",
            levels[0],
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            None,
        )
    )
    return [
        (reading_id, *row)
        for reading_id, row in zip(
            rng.sample(range(-9, 9999), len(rows)), rows, strict=True
        )
    ]


def _generate_payloads(rng: Random) -> Iterator[tuple[str, datetime, str | None]]:
    """Yield the sensor kind, arrival time and JSON payload of synthetic readings."""
    for _ in range(100):
        kind = rng.choice([*SENSOR_ID_PREFIXES])
        sensor_id = _random_sensor_id(rng, kind)
        for time in _generate_burst_times(rng, rng.randint(1, 20)):
            timestamp_variants = [
                time.isoformat(),
                f"{time}Z",
                f"{time + 5.5 * HOUR}+05:30",
                f"{time - 20 * HOUR}-20:00",
            ]
            fields = {
                "sensor_id": json.dumps(sensor_id, ensure_ascii=rng.random() < 0.5),
                "type": json.dumps(rng.choice([kind] * 9 + ["motion"])),
                "timestamp": json.dumps(rng.choice(timestamp_variants)),
                "value": rng.choice(BOUNDARY_VALUES.get(kind, "true false").split()),
            }
            if rng.random() < 0.3:
                fields[rng.choice([*fields])] = rng.choice(
                    [*EDGE_CASE_FIELDS, None, None, None]
                )
            pairs = [f'"{name}": {value}' for name, value in fields.items() if value]
            payload = "{" + ", ".join(rng.sample(pairs, len(pairs))) + "}"
            corrupted = [
                None,
                payload[:-3],
                payload[:-1] + ",}",
                *[template.format(payload) for template in PAYLOAD_TEMPLATES],
            ]
            yield kind, time + rng.choice(ARRIVAL_DELAYS), (
                rng.choice(corrupted) if rng.random() < 0.1 else payload
            )


def _generate_raw_readings(rng: Random) -> list[tuple]:
    return [
        (i, i // 15, received_at, payload)
        for i, (_, received_at, payload) in enumerate(_generate_payloads(rng))
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    sent = list(_generate_payloads(rng))
    resent = [
        (kind, received_at + rng.choice(ARRIVAL_DELAYS), payload)
        for kind, received_at, payload in rng.choices(sent, k=200)
    ]
    messages = []
    for i, (kind, received_at, payload) in enumerate(sent + resent):
        encoded = (
            None
            if payload is None
            else payload.encode(rng.choice(["utf-8"] * 4 + ["latin-1"]), "replace")
        )
        messages.append((2 * i, f"{kind}_data", i % 2, received_at, encoded))
    return messages + rng.choices(messages, k=100) + messages[:1] * 300


def _generate_batches(rng: Random) -> list[tuple]:
    rows = []
    for i in range(600):
        run_id = rng.choice([1, 2, 3 + i // 40])
        batch_size = rng.choice([0, 15, 400])
        started_at = NOW - (600 - i + rng.choice([0, 0, 30])) * SECOND
        rows.append(
            (
                3 * i,
                run_id,
                started_at,
                batch_size,
                rng.choice([0.0, 0.25, 3.5]),
                rng.randint(0, batch_size),
            )
        )
    return rows


def _generate_probes(rng: Random) -> list[tuple]:
    values = [
        0.5,
        1.0,
        1.001,
        2.0,
        2.0,
        7.5,
        7.5,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    rows = []
    for _ in range(40):
        component = rng.choice(["ingest", "ingest", "test_db", "test", ""])
        metric = rng.choice(["latency_seconds", "latency_seconds", "cpu_percent"])
        for time in _generate_burst_times(rng, 20):
            status = rng.choice(["ok", "OK", "failing"])
            rows.append(
                (
                    f"{rng.getrandbits(64):x}",
                    time,
                    component,
                    metric,
                    rng.choice(values),
                    status,
                )
            )
    return rows


def _generate_inspections(rng: Random) -> list[tuple]:
    days = [datetime(2025, 3, day) for day in (1, 7, 8, 9)] + [NOW - 20 * DAY]
    return [
        (
            inspection_id,
            _random_sensor_id(rng, rng.choice([*SENSOR_ID_PREFIXES])),
            rng.choice(days),
            rng.choice([True, False, None]),
        )
        for inspection_id in range(80)
    ]


def _generate_rules() -> list[tuple]:
    rules = [
        ("warm", "temperature", ">", Decimal(28), 300),
        ("warm", "temperature", ">", Decimal(28), 0),
        (None, "temperature", "<", Decimal(18), -1),
        ("dry", "humidity", "<", Decimal("43.2"), 3600),
        ("endless", "humidity", ">", Decimal(-50), 2**62),
        ("always", "humidity", ">", Decimal(-50), 60),
        ("unfinished", "humidity", ">=", Decimal(50), 60),
        ("unfinished", "humidity", ">", None, 60),
        ("unfinished", "temperature", ">", Decimal(20), None),
        ("no table", "motion", ">", Decimal(0), 0),
        (None, None, None, None, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
