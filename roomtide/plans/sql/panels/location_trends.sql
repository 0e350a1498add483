SELECT sensor_type, sensor_id, date_trunc('hour', timestamp) AS hour,
       avg(value) AS avg_value, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value, location
FROM ${climate_readings} JOIN sensors USING (sensor_id)
WHERE timestamp >= TIMESTAMP '2025-02-27 18:30:00'
GROUP BY ALL
ORDER BY hour
