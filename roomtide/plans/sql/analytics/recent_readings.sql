SELECT id, sensor_id, value, timestamp, created_at
FROM temperature_readings
WHERE timestamp >= TIMESTAMP '2025-02-28 17:30:00'
