SELECT date_trunc('hour', timestamp) AS hour, avg(value) AS avg_temp
FROM temperature_readings
GROUP BY ALL
ORDER BY hour
