WITH watched AS (
    SELECT id, sensor_id AS subject, timestamp, value, value > 30 AS breaches, INTERVAL 300 SECOND AS duration
    FROM ${punctual_readings}
    WHERE sensor_type = 'temperature' AND sensor_id IS NOT NULL
)
SELECT id, subject AS sensor_id, state, started_at, timestamp, value FROM ${alert_state_changes}
