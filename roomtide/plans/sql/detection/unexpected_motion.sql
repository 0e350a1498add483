WITH located AS (
    SELECT *, hour(timestamp) AS hour_of_day, timestamp >= TIMESTAMP '2025-02-27 18:30:00' AS recent
    FROM motion_events JOIN ${rooms} USING (sensor_id)
), history AS (
    SELECT location, hour_of_day, count(*) AS history_samples, count(*) FILTER (detected) AS history_detections
    FROM located
    WHERE NOT recent
    GROUP BY ALL
)
SELECT id, sensor_id, location, timestamp, history_samples, history_detections
FROM located JOIN history USING (location, hour_of_day)
WHERE recent AND detected AND history_samples >= 5 AND 20 * history_detections <= history_samples
