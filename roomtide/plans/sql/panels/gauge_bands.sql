SELECT sensor_type, sensor_id, location, value,
       CASE WHEN value < middle_from THEN 'low' WHEN value < high_from THEN 'middle' ELSE 'high' END AS band,
       threshold, value > threshold AS over_threshold
FROM ${latest_readings}
JOIN (VALUES ('temperature', 19.95, 24.90, 28), ('humidity', 43.20, 56.40, 65))
    AS gauges (sensor_type, middle_from, high_from, threshold) USING (sensor_type)
