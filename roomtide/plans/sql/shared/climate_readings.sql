-- Temperature and humidity readings with their valid range and alert limits.
SELECT sensor_type, id, sensor_id, timestamp, value, created_at, lowest, highest, low_limit, high_limit,
       value BETWEEN lowest AND highest AS plausible
FROM ${all_readings}
JOIN (VALUES ('temperature', 15, 30, 18, 28), ('humidity', 30, 70, 35, 65))
    AS limits (sensor_type, lowest, highest, low_limit, high_limit) USING (sensor_type)
