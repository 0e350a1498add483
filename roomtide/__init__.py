"""Ingestion, storage and analytics for temperature, humidity and motion telemetry on Apache Spark."""

from roomtide.model import CLIMATE, HUMIDITY, KINDS, MOTION, TEMPERATURE, SensorKind
from roomtide.session import get_session
from roomtide.sources.dataset import Dataset
from roomtide.sources.lake import Lake

__all__ = [
    "CLIMATE",
    "HUMIDITY",
    "KINDS",
    "MOTION",
    "TEMPERATURE",
    "Dataset",
    "Lake",
    "SensorKind",
    "get_session",
]
