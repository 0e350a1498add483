SELECT 'sensors' AS table_name, count(*) > 0 AS has_rows, count(*) AS row_count FROM sensors
UNION ALL BY NAME
SELECT table_name, count(id) > 0 AS has_rows, count(id) AS row_count,
       count(DISTINCT date_trunc('month', timestamp)) AS months,
       count(id) FILTER (sensor_id IS NULL) AS null_sensor_rows,
       count(id) FILTER (sensor_id IS NOT NULL AND type IS NULL) AS orphan_rows,
       count(id) FILTER (type <> sensor_type) AS mistyped_rows
FROM (VALUES ('temperature_readings'), ('humidity_readings'), ('motion_events')) AS expected (table_name)
LEFT JOIN ${all_readings} USING (table_name)
LEFT JOIN sensors USING (sensor_id)
GROUP BY ALL
