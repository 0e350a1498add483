SELECT sensor_id, avg(value) AS avg_temp, count(*) AS reading_count
FROM temperature_readings
WHERE timestamp >= TIMESTAMP '2024-12-01' AND timestamp < TIMESTAMP '2025-01-01'
GROUP BY ALL
