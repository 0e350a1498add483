WITH drops AS (
    SELECT id, sensor_id, location, timestamp, value, lag(value) OVER series AS previous_value
    FROM temperature_readings JOIN ${rooms} USING (sensor_id)
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp, id)
    QUALIFY value <= previous_value - 1.50 AND timestamp <= lag(timestamp) OVER series + INTERVAL 10 MINUTE
), detections AS (
    SELECT location, timestamp AS motion_at FROM motion_events JOIN ${rooms} USING (sensor_id) WHERE detected
)
SELECT drops.*, motion_at
FROM drops ASOF JOIN detections ON drops.location = detections.location AND timestamp >= motion_at
WHERE timestamp <= motion_at + INTERVAL 10 MINUTE
