SELECT sensor_id, type, location, max(timestamp) AS last_seen,
       (epoch_us(TIMESTAMP '2025-02-28 18:30:00') - epoch_us(last_seen)) // 1000000 AS silent_seconds
FROM sensors
LEFT JOIN (SELECT * FROM ${all_readings} WHERE timestamp <= TIMESTAMP '2025-02-28 18:30:00') USING (sensor_id)
WHERE status = 'active'
GROUP BY sensor_id, type, location
HAVING last_seen IS NULL OR last_seen < TIMESTAMP '2025-02-28 15:30:00'
