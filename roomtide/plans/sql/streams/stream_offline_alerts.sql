SELECT sensor_id, timestamp AS last_seen, timestamp + INTERVAL 3 HOUR AS alert_at,
       lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS back_at
FROM (SELECT DISTINCT sensor_id, timestamp FROM ${punctual_readings} WHERE sensor_id IS NOT NULL)
QUALIFY (back_at IS NULL OR back_at > alert_at) AND alert_at <= TIMESTAMP '2025-02-28 18:30:00'
