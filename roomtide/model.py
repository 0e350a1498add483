"""Sensor kinds and their per-kind configuration.

Operators take a sequence of kinds. To override limits, pass a modified copy such as
``dataclasses.replace(TEMPERATURE, alert_limits=(16, 26))``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

# Lower and upper bounds.
Limits = tuple[float, float]


@dataclass(frozen=True)
class SensorKind:
    """Configuration for one kind of sensor. A kind without a ``valid_range`` reports booleans instead of numbers."""

    name: str
    id_marker: str
    table: str
    topic: str
    unit: str
    metric_prefix: str
    retention: timedelta
    valid_range: tuple[int, int] | None = None
    alert_limits: Limits | None = None

    @property
    def numeric(self) -> bool:
        return self.valid_range is not None


Kinds = Sequence[SensorKind]

TEMPERATURE = SensorKind(
    name="temperature",
    id_marker="temp_sensor",
    table="temperature_readings",
    topic="temperature_data",
    unit="celsius",
    metric_prefix="temp",
    retention=timedelta(days=30),
    valid_range=(15, 30),
    alert_limits=(18, 28),
)
HUMIDITY = SensorKind(
    name="humidity",
    id_marker="humidity_sensor",
    table="humidity_readings",
    topic="humidity_data",
    unit="percent",
    metric_prefix="humidity",
    retention=timedelta(days=30),
    valid_range=(30, 70),
    alert_limits=(35, 65),
)
MOTION = SensorKind(
    name="motion",
    id_marker="motion_sensor",
    table="motion_events",
    topic="motion_data",
    unit="boolean",
    metric_prefix="motion",
    retention=timedelta(days=7),
)

# Order determines precedence when a sensor id contains more than one marker.
KINDS = (TEMPERATURE, HUMIDITY, MOTION)
CLIMATE = (TEMPERATURE, HUMIDITY)

SYSTEM_METRICS_RETENTION = timedelta(days=7)

# Target upper bound for both batch duration and the ingestion latency of a reading.
LATENCY_TARGET = timedelta(seconds=1)

# Maximum length of each registry column, in characters.
REGISTRY_MAX_LENGTHS = {"sensor_id": 50, "type": 20, "location": 100}
