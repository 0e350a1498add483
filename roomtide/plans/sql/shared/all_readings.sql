-- The three tables as one. level is the value, or 1 and 0 for motion detected and not.
SELECT 'temperature' AS sensor_type, 'temperature_readings' AS table_name, id, sensor_id, timestamp,
       value, NULL::BOOLEAN AS detected, value AS level, created_at
FROM temperature_readings
UNION ALL
SELECT 'humidity', 'humidity_readings', id, sensor_id, timestamp, value, NULL, value, created_at
FROM humidity_readings
UNION ALL
SELECT 'motion', 'motion_events', id, sensor_id, timestamp, NULL, detected, detected::INT::DECIMAL(5, 2), created_at
FROM motion_events
