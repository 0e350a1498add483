WITH summed AS (
    SELECT *, (value * 100)::HUGEINT AS cents, count(*) OVER baseline AS n, sum(cents) OVER baseline AS total,
           n * sum(cents * cents) OVER baseline - total * total AS scatter
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL
    WINDOW baseline AS (
        PARTITION BY sensor_type, sensor_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT sensor_type, id, sensor_id, timestamp, value, n AS baseline_count, total / n / 100 AS baseline_avg,
       sqrt(scatter / (n * (n - 1))) / 100 AS baseline_std, (value - baseline_avg) / baseline_std AS z_score
FROM summed
WHERE n >= 12 AND scatter > 0 AND (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * scatter
