SELECT sensor_id, count(*) AS reading_count, count(*) FILTER (lead_seconds > 0) AS early_count,
       avg(lead_seconds) FILTER (lead_seconds > 0) AS avg_lead_seconds, max(lead_seconds) AS max_lead_seconds,
       max(created_at) FILTER (lead_seconds > 0) AS last_early_at
FROM (SELECT *, epoch(timestamp - created_at) AS lead_seconds FROM ${all_readings})
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
HAVING early_count > 0
