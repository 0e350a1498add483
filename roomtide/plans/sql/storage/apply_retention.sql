WITH judged AS (
    SELECT *, timestamp >= TIMESTAMP '2025-02-28 18:30:00'
                  - to_days(if(table_name IN ('motion_events', 'system_metrics'), 7, 30)) AS kept
    FROM ${monthly_rows}
)
SELECT table_name, month, count(*) AS rows_before, count(*) FILTER (kept) AS rows_kept,
       min(timestamp) FILTER (kept) AS oldest_kept
FROM judged
GROUP BY ALL
