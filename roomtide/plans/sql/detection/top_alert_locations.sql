WITH weeks AS (
    SELECT sensor_type, date_trunc('week', timestamp)::DATE AS week, location,
           count(*) FILTER (value NOT BETWEEN low_limit AND high_limit) AS alert_count, count(*) AS reading_count
    FROM ${climate_readings} JOIN ${rooms} USING (sensor_id)
    GROUP BY ALL
)
SELECT sensor_type, week,
       (row_number() OVER (PARTITION BY sensor_type, week ORDER BY alert_count DESC, location))::INT AS position,
       location, alert_count, reading_count, 100 * alert_count / reading_count AS alert_rate
FROM weeks
WHERE alert_count > 0
QUALIFY position <= 10
