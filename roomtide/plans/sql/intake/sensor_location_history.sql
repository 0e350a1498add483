WITH states AS (
    SELECT sensor_id, location, NULL::TIMESTAMP AS valid_from FROM sensors
    UNION ALL
    SELECT sensor_id, location, submitted_at
    FROM ${valid_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY sensor_id, submitted_at)
), arrivals AS (
    SELECT *
    FROM states
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR location IS DISTINCT FROM lag(location) OVER in_time
)
SELECT sensor_id, (row_number() OVER in_time)::INT AS version, location, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM arrivals
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY valid_from NULLS FIRST)
