SELECT sensor_id, type, location, status, greatest(sensors.last_reading, newest) AS last_reading, created_at,
       if(newest > coalesce(sensors.last_reading, '-infinity'), TIMESTAMP '2025-02-28 18:30:00', updated_at)
           AS updated_at
FROM sensors
LEFT JOIN (
    SELECT sensor_id, max(timestamp) AS newest
    FROM ${all_readings}
    WHERE timestamp <= TIMESTAMP '2025-02-28 18:30:00'
    GROUP BY ALL
) USING (sensor_id)
