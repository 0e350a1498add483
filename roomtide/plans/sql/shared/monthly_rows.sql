-- Every row of the four monthly tables, with the sensor or component that it is about.
SELECT table_name, strftime(timestamp, '%Y-%m') AS month, sensor_id AS subject, timestamp FROM ${all_readings}
UNION ALL
SELECT 'system_metrics', strftime(timestamp, '%Y-%m'), component, timestamp FROM system_metrics
