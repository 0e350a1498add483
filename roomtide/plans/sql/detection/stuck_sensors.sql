WITH spells AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type, sensor_id ORDER BY timestamp, id)
            - row_number() OVER (PARTITION BY sensor_type, sensor_id, value ORDER BY timestamp, id) AS spell
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_type, sensor_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, value,
       count(*) AS reading_count
FROM spells
GROUP BY sensor_type, sensor_id, value, spell
HAVING count(DISTINCT timestamp) >= 6 AND ended_at >= started_at + INTERVAL 1 HOUR
