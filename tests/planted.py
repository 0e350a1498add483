"""Synthetic data for a small sensor fleet with known daily patterns and faults, plus duplicate and invalid rows."""

import math
from datetime import datetime
from decimal import Decimal
from random import Random

from roomtide.functions.times import DAY, HOUR, MINUTE

START = datetime(2025, 2, 14)
ROOMS = range(32)


def warmest_hour(room: int) -> int:
    return 6 * (room % 4)


def is_faulty(room: int) -> bool:
    """Return whether the room's humidity sensor is stuck at a constant value."""
    return room % 3 == 0


def generate_synthetic_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    readings_by_table = {
        "temperature_readings": [],
        "humidity_readings": [],
        "motion_events": [],
    }
    for room in ROOMS:
        # The last room's sensors only start reporting after the training period.
        for hour in range(9 * 24 if room == ROOMS[-1] else 0, 11 * 24):
            timestamp = START + hour * HOUR + rng.randint(0, 59) * MINUTE
            daily_cycle = math.cos((hour - warmest_hour(room)) * math.pi / 12)
            readings_by_table["temperature_readings"].append(
                (
                    f"t{room}",
                    _to_decimal(22 + 3 * daily_cycle + rng.gauss(0, 0.1)),
                    timestamp,
                )
            )
            readings_by_table["humidity_readings"].append(
                (f"h{room}", _to_decimal(rng.gauss(50, not is_faulty(room))), timestamp)
            )
            readings_by_table["motion_events"].append(
                (
                    f"m{room}",
                    rng.random() < (0.9 if daily_cycle > 0.5 else 0.05),
                    timestamp,
                )
            )

    corrupt_values = {
        "temperature_readings": _to_decimal(999.99),
        "humidity_readings": _to_decimal(-40),
        "motion_events": False,
    }
    tables = {}
    for name, rows in readings_by_table.items():
        duplicate_rows = rng.choices(rows, k=100)
        null_sensor_rows = [
            (None, value, timestamp) for _, value, timestamp in rng.choices(rows, k=50)
        ]
        corrupt_rows = [
            (sensor, corrupt_values[name], timestamp)
            for sensor, _, timestamp in rng.choices(rows, k=50)
        ]
        tables[name] = [
            (row_id, *row, None)
            for row_id, row in enumerate(
                rows + duplicate_rows + null_sensor_rows + corrupt_rows
            )
        ]

    inspections = [
        (f"h{room}", datetime(2025, 3, 1) + room // 3 * DAY, is_faulty(room))
        for room in ROOMS
    ]
    inspections += [
        (sensor, datetime(2025, 3, 9), None)
        for sensor in (None, "never reported", "h0")
    ]
    tables["sensor_inspections"] = [
        (row_id, *inspection) for row_id, inspection in enumerate(inspections)
    ]
    tables["sensors"] = [
        (f"{sensor_type}{room}", sensor_type, f"room {room}", *[None] * 4)
        for room in ROOMS
        for sensor_type in "thm"
    ]
    return tables


def _to_decimal(value: float) -> Decimal:
    return Decimal(f"{value:.2f}")
