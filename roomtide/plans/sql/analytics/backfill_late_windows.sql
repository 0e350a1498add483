WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
           coalesce(created_at >= window_start + INTERVAL 5 MINUTE, false) AS late
    FROM ${all_readings}
), on_time AS (
    WITH windowed AS (SELECT * FROM placed WHERE NOT late) SELECT * FROM ${metrics_of_windows}
), complete AS (
    WITH windowed AS (SELECT * FROM placed) SELECT * FROM ${metrics_of_windows}
), late_counts AS (
    SELECT replace(sensor_type, 'temperature', 'temp') AS prefix, sensor_id, window_start, count(*) AS late_count
    FROM placed
    WHERE late
    GROUP BY ALL
)
SELECT complete.sensor_id, complete.metric_name, complete.window_start,
       on_time.value AS old_value, complete.value AS new_value, late_count
FROM complete
LEFT JOIN on_time
    ON on_time.sensor_id IS NOT DISTINCT FROM complete.sensor_id
    AND on_time.metric_name = complete.metric_name AND on_time.window_start = complete.window_start
LEFT JOIN late_counts
    ON late_counts.sensor_id IS NOT DISTINCT FROM complete.sensor_id
    AND prefix = split_part(complete.metric_name, '_', 1) AND late_counts.window_start = complete.window_start
WHERE old_value IS DISTINCT FROM new_value
