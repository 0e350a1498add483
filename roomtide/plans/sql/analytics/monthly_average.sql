SELECT sensor_id, date_trunc('month', timestamp)::TIMESTAMP AS month, avg(value) AS avg_temp
FROM temperature_readings
WHERE timestamp >= TIMESTAMP '2024-12-01' AND timestamp < TIMESTAMP '2025-03-01'
GROUP BY ALL
ORDER BY sensor_id NULLS LAST, month
