WITH placed AS (
    SELECT sensor_type, sensors.sensor_id, timestamp, value,
           if(update_id IS NULL, sensors.location, updates.location) AS location
    FROM ${climate_readings}
    JOIN sensors USING (sensor_id)
    LEFT JOIN ${valid_updates} AS updates ON updates.sensor_id = sensors.sensor_id AND submitted_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY sensor_type, id ORDER BY submitted_at DESC, update_id DESC) = 1
)
SELECT sensor_type, location, timestamp::DATE AS day, count(*) AS reading_count,
       count(DISTINCT sensor_id) AS sensor_count, avg(value) AS avg_value
FROM placed
GROUP BY ALL
