WITH located AS (SELECT * FROM ${punctual_readings} JOIN ${rooms} USING (sensor_id))
SELECT id, sensor_id, location, timestamp, value
FROM located AS reading
WHERE sensor_type = 'temperature' AND value > 28 AND EXISTS (
    SELECT 1
    FROM located AS motion
    WHERE motion.detected AND motion.location = reading.location
      AND motion.timestamp BETWEEN reading.timestamp - INTERVAL 10 MINUTE AND reading.timestamp
)
