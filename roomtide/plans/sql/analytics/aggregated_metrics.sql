SELECT sensor_id, sensor_type, location, date_trunc('hour', timestamp) AS timestamp,
       avg(level) AS avg_value, min(level)::DOUBLE AS min_value, max(level)::DOUBLE AS max_value, count(*) AS count,
       CASE sensor_type WHEN 'temperature' THEN 'celsius' WHEN 'humidity' THEN 'percent' ELSE 'boolean' END AS unit
FROM ${all_readings} JOIN ${rooms} USING (sensor_id)
GROUP BY ALL
