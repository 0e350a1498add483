WITH windowed AS (
    SELECT *, TIMESTAMP '2025-02-28 18:25:00' AS window_start
    FROM ${all_readings}
    WHERE timestamp >= window_start AND timestamp < window_start + INTERVAL 5 MINUTE
)
SELECT * FROM ${metrics_of_windows}
