WITH watched AS (
    SELECT id, component AS subject, timestamp, metric_value AS value, metric_value > 1 AS breaches,
           INTERVAL 120 SECOND AS duration
    FROM system_metrics
    WHERE metric_name = 'latency_seconds' AND isfinite(metric_value)
)
SELECT id, subject AS component, state, started_at, timestamp, value FROM ${alert_state_changes}
