SELECT sensor_type, sensor_id, date_trunc('hour', timestamp) AS hour,
       avg(value) AS avg_value, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
       nullif(count(detected), 0) AS total_events, 100 * avg(detected::INT) AS activity_rate
FROM ${all_readings}
WHERE timestamp >= TIMESTAMP '2025-02-27 18:30:00' AND timestamp < TIMESTAMP '2025-02-28 18:30:00'
GROUP BY ALL
ORDER BY hour
