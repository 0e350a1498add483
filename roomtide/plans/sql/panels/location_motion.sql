SELECT sensor_id, date_trunc('hour', timestamp) AS hour, count(*) AS total_events,
       100 * avg(detected::INT) AS activity_rate, location
FROM motion_events JOIN sensors USING (sensor_id)
WHERE timestamp >= TIMESTAMP '2025-02-27 18:30:00'
GROUP BY ALL
ORDER BY hour
