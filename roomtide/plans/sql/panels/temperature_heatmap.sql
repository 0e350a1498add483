WITH cells AS (
    SELECT location, strftime(timestamp, '%H:00') AS hour_label, avg(value) AS avg_temp
    FROM temperature_readings JOIN ${rooms} USING (sensor_id)
    WHERE value BETWEEN 15 AND 30 AND timestamp >= TIMESTAMP '2025-02-27 18:30:00'
    GROUP BY ALL
), grid AS (
    SELECT location, unnest((SELECT list(DISTINCT hour_label) FROM cells)) AS hour_label
    FROM (SELECT DISTINCT location FROM cells)
)
SELECT location, hour_label, avg_temp FROM grid LEFT JOIN cells USING (location, hour_label)
