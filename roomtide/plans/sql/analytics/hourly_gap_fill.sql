WITH hourly AS (
    SELECT sensor_type, sensor_id, date_trunc('hour', timestamp) AS hour, count(*) AS reading_count, avg(value) AS value
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER series) AS hours, lead(value) OVER series AS next_value
    FROM hourly
    WINDOW series AS (PARTITION BY sensor_type, sensor_id ORDER BY hour)
    QUALIFY hours BETWEEN 2 AND 25
)
SELECT * FROM hourly
UNION ALL
SELECT sensor_type, sensor_id, hour + to_hours(step), 0, value + (next_value - value) * step / hours
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps)
