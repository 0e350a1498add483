WITH held AS (
    SELECT *, least(
        lead(timestamp) OVER (PARTITION BY sensor_type, sensor_id ORDER BY timestamp, id), timestamp + INTERVAL 1 HOUR
    ) AS until, (timestamp::DATE + 1)::TIMESTAMP AS midnight
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL
), parts AS (
    SELECT *, timestamp::DATE AS day, epoch_us(least(until, midnight)) - epoch_us(timestamp) AS held_us FROM held
    UNION ALL
    SELECT *, midnight::DATE, epoch_us(until) - epoch_us(midnight) FROM held
)
SELECT sensor_type, sensor_id, day, sum(held_us)::BIGINT AS covered_us,
       sum(if(value > high_limit, held_us, 0))::BIGINT AS above_us,
       sum(if(value < low_limit, held_us, 0))::BIGINT AS below_us,
       sum(value::DECIMAL(20, 2) * held_us) / covered_us AS time_weighted_avg
FROM parts
WHERE held_us > 0
GROUP BY sensor_type, sensor_id, day
