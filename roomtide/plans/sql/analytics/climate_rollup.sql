WITH located AS (
    SELECT sensor_type, sensor_id, location, strftime(timestamp, '%Y-%m') AS month, value
    FROM ${climate_readings} JOIN sensors USING (sensor_id)
)
SELECT sensor_type, ['location_month', 'location', 'month', 'total'][1 + grouping(location, month)] AS level,
       location, month, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM located
GROUP BY sensor_type, CUBE (location, month)
