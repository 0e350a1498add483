-- The recurrence is folded over each reading's last 200; anything earlier weighs less than 1e-19.
SELECT sensor_type, id, sensor_id, timestamp, value,
       list_reduce(recent, lambda so_far, next_value: 0.2 * next_value + 0.8 * so_far) AS smoothed
FROM (
    SELECT *, list(value::DOUBLE) OVER (
        PARTITION BY sensor_type, sensor_id ORDER BY timestamp, id ROWS 199 PRECEDING
    ) AS recent
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL AND plausible
)
