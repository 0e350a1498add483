"""Sensor registry maintenance: update validation, upserts, last-seen tracking and location history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import first_match, is_true
from roomtide.functions.times import HOUR, MICROSECOND, timestamp_lit, seconds_between
from roomtide.model import REGISTRY_MAX_LENGTHS
from roomtide.operators.selection import drop_null_sensor_ids, filter_time_range
from roomtide.operators.series import SlicedSeries, row_number
from roomtide.session import materialize

ACTIVE = "active"
OFFLINE_THRESHOLD = 3 * HOUR


def _update_rejection_reason() -> Column:
    null_checks = [
        (F.col(name).isNull(), f"missing_{name}") for name in ("sensor_id", "type")
    ]
    length_checks = [
        (F.length(name) > max_length, f"{name}_too_long")
        for name, max_length in REGISTRY_MAX_LENGTHS.items()
    ]
    return first_match(null_checks + length_checks)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates that have a ``sensor_id`` and ``type`` and fit the registry's column length limits."""
    return updates.filter(_update_rejection_reason().isNull())


def refused_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates, deduplicated, with their rejection ``reason``."""
    return (
        updates.withColumn("reason", _update_rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each sensor's latest valid update (``winner``) and the time of its earliest (``first_submitted_at``)."""
    return (
        filter_valid_updates(updates)
        .groupBy("sensor_id")
        .agg(
            F.max(F.struct("submitted_at", "update_id", "type", "location")).alias(
                "winner"
            ),
            F.min("submitted_at").alias("first_submitted_at"),
        )
    )


def merge_updates(
    sensors_with_metadata: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert ``updates`` into the registry. Existing sensors change only type and location; new ones are active.

    Updates older than the currently applied update are ignored.
    """
    is_new = F.col("created_by_update").isNull()
    is_updated = F.col("winner").isNotNull() & ~is_true(
        _latest_update_version() < F.col("update_in_force")
    )
    merged = sensors_with_metadata.join(
        get_latest_updates(updates), "sensor_id", "full"
    )
    return merged.select(
        "sensor_id",
        _update_column_if(is_updated, "type", F.col("winner.type")),
        _update_column_if(is_updated, "location", F.col("winner.location")),
        _update_column_if(is_new, "status", F.lit(ACTIVE)),
        "last_reading",
        _update_column_if(is_new, "created_at", timestamp_lit(as_of)),
        _update_column_if(is_updated, "updated_at", timestamp_lit(as_of)),
        _update_column_if(is_updated, "update_in_force", _latest_update_version()),
        _update_column_if(is_new, "created_by_update", F.lit(False)),
    )


def with_update_metadata(sensors: DataFrame) -> DataFrame:
    """Add any missing metadata columns: the currently applied update, and whether an update created the sensor."""
    null_version = F.lit(None).cast("struct<submitted_at:timestamp,update_id:bigint>")
    defaults = {"update_in_force": null_version, "created_by_update": F.lit(False)}
    return sensors.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in sensors.columns
        }
    )


def get_changed_entries(
    sensors_with_metadata: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the registry rows that ``updates`` insert or change, timestamped with the updates' submission times.

    Handles out-of-order and duplicate updates: one older than the currently applied update does not replace it,
    but can still backdate ``created_at`` for a sensor that was created by an update.
    """
    is_new = F.col("created_by_update").isNull()
    is_newer_version = ~is_true(_latest_update_version() <= F.col("update_in_force"))
    should_set_created_at = is_new | (
        F.col("created_by_update") & (F.col("first_submitted_at") < F.col("created_at"))
    )
    latest_updates = get_latest_updates(updates)
    # Filter the registry with a semi join first so Spark can broadcast a small batch instead of shuffling the registry.
    affected_sensors = sensors_with_metadata.join(
        latest_updates, "sensor_id", "left_semi"
    )
    return (
        latest_updates.join(affected_sensors, "sensor_id", "left")
        .filter(is_newer_version | should_set_created_at)
        .select(
            "sensor_id",
            _update_column_if(is_newer_version, "type", F.col("winner.type")),
            _update_column_if(is_newer_version, "location", F.col("winner.location")),
            _update_column_if(is_new, "status", F.lit(ACTIVE)),
            "last_reading",
            _update_column_if(
                should_set_created_at, "created_at", F.col("first_submitted_at")
            ),
            _update_column_if(
                is_newer_version, "updated_at", F.col("winner.submitted_at")
            ),
            _update_column_if(
                is_newer_version, "update_in_force", _latest_update_version()
            ),
            _update_column_if(is_new, "created_by_update", F.lit(True)),
        )
    )


def last_seen(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each sensor's latest timestamp at or before ``as_of``, ignoring future-dated readings from clock skew."""
    past_readings = filter_time_range(
        drop_null_sensor_ids(readings), end=as_of + MICROSECOND
    )
    return past_readings.groupBy("sensor_id").agg(F.max("timestamp").alias("last_seen"))


def refresh_last_reading(
    sensors: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Advance each sensor's ``last_reading`` to its latest reading time, never moving it backwards."""
    has_newer_reading = F.col("last_seen").isNotNull() & ~is_true(
        F.col("last_reading") >= F.col("last_seen")
    )
    new_values = {
        "last_reading": F.col("last_seen"),
        "updated_at": timestamp_lit(as_of),
    }
    return sensors.join(last_seen(readings, as_of), "sensor_id", "left").select(
        *[
            (
                _update_column_if(has_newer_reading, name, new_values[name])
                if name in new_values
                else name
            )
            for name in sensors.columns
        ]
    )


def find_silent_sensors(
    sensors: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    offline_threshold: timedelta = OFFLINE_THRESHOLD,
) -> DataFrame:
    """Active sensors that never reported, or not for longer than ``silence``."""
    return (
        sensors.filter(F.col("status") == ACTIVE)
        .join(last_seen(readings, as_of), "sensor_id", "left")
        .filter(
            ~is_true(F.col("last_seen") >= timestamp_lit(as_of - offline_threshold))
        )
        .select(
            "sensor_id",
            "type",
            "location",
            "last_seen",
            F.floor(seconds_between("last_seen", timestamp_lit(as_of))).alias(
                "silent_seconds"
            ),
        )
    )


def get_location_changes(updates: DataFrame) -> DataFrame:
    """Return the ``location`` assigned to each sensor at each ``timestamp``; the highest update ``id`` breaks ties."""
    return (
        filter_valid_updates(updates)
        .groupBy("sensor_id", F.col("submitted_at").alias("timestamp"))
        .agg(
            F.max("update_id").alias("id"),
            F.max_by("location", "update_id").alias("location"),
        )
    )


def build_location_history(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each sensor's versioned location history (SCD Type 2). The registry's entry has a null ``valid_from``."""
    states = (
        get_location_changes(updates)
        .select("sensor_id", "location", F.col("timestamp").alias("valid_from"))
        .unionByName(sensors.select("sensor_id", "location"), allowMissingColumns=True)
    )
    # Wrap in a struct to distinguish "no previous row" from "previous row with a null location".
    location_struct = F.struct("location")
    with_previous_location = SlicedSeries(
        states, ["sensor_id"], ["valid_from"]
    ).with_previous(before=location_struct)
    changes = materialize(
        with_previous_location.filter(
            ~F.col("before").eqNullSafe(location_struct)
        ).drop("before")
    )
    versions = SlicedSeries(changes, ["sensor_id"], ["valid_from"]).annotate(
        version=row_number()
    )
    end_times = versions.select(
        "sensor_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["sensor_id", "version"], "left").select(
        "sensor_id", F.col("version").cast("int"), "location", "valid_from", "valid_to"
    )


def _latest_update_version() -> Column:
    return F.struct("winner.submitted_at", "winner.update_id")


def _update_column_if(condition: Column, name: str, value: Column) -> Column:
    return F.when(condition, value).otherwise(F.col(name)).alias(name)
