SELECT timestamp::DATE AS day, avg(value) AS avg_temp
FROM temperature_readings
WHERE sensor_id = 'temp_sensor_1000' AND timestamp >= TIMESTAMP '2025-01-01' AND timestamp < TIMESTAMP '2025-02-01'
GROUP BY ALL
ORDER BY day
