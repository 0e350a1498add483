WITH detections AS (
    SELECT location, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY location ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM ${punctual_readings} JOIN ${rooms} USING (sensor_id)
    WHERE detected
)
SELECT location, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS detections
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY timestamp) AS session FROM detections)
GROUP BY location, session
