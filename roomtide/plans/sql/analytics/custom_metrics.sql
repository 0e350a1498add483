WITH figures AS (
    SELECT location, date_trunc('hour', timestamp) AS hour,
           max(value) FILTER (sensor_type = 'temperature') - min(value) FILTER (sensor_type = 'temperature') AS swing,
           avg(value) FILTER (sensor_type = 'temperature') AS temp_avg,
           avg(value) FILTER (sensor_type = 'humidity') AS humidity_avg, 100 * avg(detected::INT) AS motion_rate
    FROM ${all_readings} JOIN ${rooms} USING (sensor_id)
    WHERE CASE sensor_type WHEN 'temperature' THEN value BETWEEN 15 AND 30
                           WHEN 'humidity' THEN value BETWEEN 30 AND 70 ELSE true END
    GROUP BY ALL
), metrics AS (
    SELECT location, hour, unnest(['temp_swing', 'dew_point', 'idle_warmth']) AS metric_name,
           unnest([swing, temp_avg - (100 - humidity_avg) / 5, (temp_avg - 18) * (1 - motion_rate / 100)]) AS result
    FROM figures
)
SELECT location, hour, metric_name, if(abs(result) < 1e-9, 0, result) AS value FROM metrics WHERE result IS NOT NULL
