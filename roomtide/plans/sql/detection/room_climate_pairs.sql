WITH temperatures AS (
    SELECT id, sensor_id, location, timestamp, value AS temperature
    FROM temperature_readings JOIN ${rooms} USING (sensor_id)
), humidities AS (
    SELECT location, max(id) AS humidity_id, timestamp AS humidity_at, max_by(value, id) AS humidity
    FROM humidity_readings JOIN ${rooms} USING (sensor_id)
    GROUP BY location, timestamp
), partners AS (
    SELECT id, humidity_id, humidity_at, humidity
    FROM temperatures ASOF JOIN humidities ON temperatures.location = humidities.location AND timestamp >= humidity_at
    WHERE timestamp <= humidity_at + INTERVAL 1 HOUR
)
SELECT * FROM temperatures LEFT JOIN partners USING (id)
