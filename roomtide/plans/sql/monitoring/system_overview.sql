SELECT component, metric_name, date_trunc('hour', timestamp) AS hour, count(*) AS sample_count,
       avg(metric_value) AS avg_value, max(metric_value) AS max_value,
       list(metric_value ORDER BY metric_value)[(95 * count(*) + 99) // 100] AS p95_value,
       count(*) FILTER (status <> 'ok') AS unhealthy_count, last(status ORDER BY timestamp, id) AS last_status
FROM system_metrics
WHERE isfinite(metric_value)
GROUP BY ALL
