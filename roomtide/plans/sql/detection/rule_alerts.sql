WITH watched AS (
    SELECT *, if(comparator = '>', value > threshold, value < threshold) AS breaches,
           count(*) FILTER (NOT breaches) OVER (PARTITION BY rule_id, sensor_id ORDER BY timestamp, id) AS calm_so_far
    FROM ${climate_readings} JOIN alert_rules USING (sensor_type)
    WHERE sensor_id IS NOT NULL AND comparator IN ('>', '<')
)
SELECT rule_id, first(id ORDER BY timestamp, id) AS first_id, rule_name, sensor_id,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS reading_count,
       if(comparator = '>', max(value), min(value)) AS worst_value
FROM watched
WHERE breaches
GROUP BY rule_id, rule_name, comparator, duration_seconds, sensor_id, calm_so_far
HAVING epoch(ended_at - started_at) >= duration_seconds
