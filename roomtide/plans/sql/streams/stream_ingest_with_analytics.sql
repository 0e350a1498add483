WITH windowed AS (
    SELECT sensor_type, sensor_id, coalesce(value, boolean_value::INT) AS level,
           time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start
    FROM ${screened_readings}
    WHERE outcome = 'stored' AND received_at < window_start + INTERVAL 5 MINUTE
)
SELECT * FROM ${metrics_of_windows}
