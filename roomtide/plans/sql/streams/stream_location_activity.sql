WITH windowed AS (
    SELECT location, detected,
           time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${punctual_readings} JOIN ${rooms} USING (sensor_id)
    WHERE sensor_type = 'motion'
)
SELECT location, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_events,
       count(*) FILTER (detected) AS detections, 100 * detections / total_events AS activity_rate
FROM windowed
GROUP BY location, window_start
