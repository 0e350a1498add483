"""Explicit schemas for the input tables. Schema inference is never used, and all timestamps are UTC."""

_MEASUREMENT_SCHEMA = "id bigint, sensor_id string, value decimal(5,2), timestamp timestamp, created_at timestamp"

TABLE_SCHEMAS = {
    "sensors": (
        "sensor_id string, type string, location string, status string, "
        "last_reading timestamp, created_at timestamp, updated_at timestamp"
    ),
    "sensor_updates": (
        "update_id bigint, sensor_id string, type string, location string, submitted_at timestamp"
    ),
    "raw_readings": "reading_id bigint, batch_id bigint, received_at timestamp, payload string",
    "broker_messages": (
        "offset_no bigint, topic string, partition_no bigint, received_at timestamp, payload binary"
    ),
    "temperature_readings": _MEASUREMENT_SCHEMA,
    "humidity_readings": _MEASUREMENT_SCHEMA,
    "motion_events": "id bigint, sensor_id string, detected boolean, timestamp timestamp, created_at timestamp",
    "batch_log": (
        "batch_id bigint, run_id bigint, started_at timestamp, "
        "batch_size bigint, processing_time double, error_count bigint"
    ),
    "system_metrics": (
        "id string, timestamp timestamp, component string, "
        "metric_name string, metric_value double, status string"
    ),
    "sensor_inspections": "inspection_id bigint, sensor_id string, inspected_at timestamp, faulty boolean",
    "alert_rules": (
        "rule_id bigint, rule_name string, sensor_type string, "
        "comparator string, threshold decimal(5,2), duration_seconds bigint"
    ),
}

# Common schema that operators expect for readings of any sensor type. Exactly one of value and detected is non-null.
READING_COLUMNS = (
    "sensor_type",
    "id",
    "sensor_id",
    "timestamp",
    "value",
    "detected",
    "created_at",
)
VALUE_TYPE = "decimal(5,2)"

# Key and sort order of a time series, which holds one sensor's readings of one type.
SERIES_KEY = ("sensor_type", "sensor_id")
READING_ORDER = ("timestamp", "id")

MESSAGE_KEY = ("topic", "partition_no", "offset_no")
