SELECT 'sensor' AS lookup, id, sensor_id, value, timestamp
FROM temperature_readings
WHERE sensor_id = 'temp_sensor_1000' AND timestamp > TIMESTAMP '2025-02-27 18:30:00'
UNION ALL
SELECT 'timestamp', id, sensor_id, value, timestamp
FROM temperature_readings
WHERE timestamp = TIMESTAMP '2025-02-28 18:30:00'
UNION ALL
SELECT 'id', id, sensor_id, value, timestamp
FROM temperature_readings
WHERE id = (SELECT max(id) FROM temperature_readings)
