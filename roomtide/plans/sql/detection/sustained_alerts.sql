WITH watched AS (
    SELECT 'high_temperature' AS rule_name, 300 AS duration, sensor_id AS subject, timestamp, value::DOUBLE AS value,
           value > 30 AS breaches,
           count(*) FILTER (value <= 30) OVER (PARTITION BY sensor_id ORDER BY timestamp, id) AS calm_so_far
    FROM temperature_readings
    WHERE sensor_id IS NOT NULL
    UNION ALL
    SELECT 'system_latency', 120, component, timestamp, metric_value, metric_value > 1,
           count(*) FILTER (metric_value <= 1) OVER (PARTITION BY component ORDER BY timestamp, id)
    FROM system_metrics
    WHERE metric_name = 'latency_seconds' AND isfinite(metric_value)
)
SELECT rule_name, subject, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS sample_count,
       max(value) AS peak_value
FROM watched
WHERE breaches
GROUP BY rule_name, duration, subject, calm_so_far
HAVING ended_at >= started_at + to_seconds(duration)
