WITH RECURSIVE kept AS (
    SELECT sensor_type, sensor_id, (value * 100)::HUGEINT AS cents, 0 AS pass
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL
    UNION ALL
    SELECT sensor_type, sensor_id, cents, pass + 1
    FROM (
        SELECT *, count(*) OVER series AS n, sum(cents) OVER series AS total, sum(cents * cents) OVER series AS squares
        FROM kept
        WINDOW series AS (PARTITION BY sensor_type, sensor_id)
    )
    WHERE pass < 10 AND (n * cents - total) * (n * cents - total) * (n - 1) <= 9 * n * (n * squares - total * total)
), passes AS (
    SELECT sensor_type, sensor_id, pass, count(*) AS size, avg(cents) / 100 AS mean,
           coalesce(stddev_samp(cents), 0) / 100 AS deviation
    FROM kept
    GROUP BY ALL
)
SELECT sensor_type, sensor_id, max(size) AS reading_count, min(size) AS kept_count,
       (count(DISTINCT size) - 1)::INT AS rounds, max_by(mean, pass) AS baseline, max_by(deviation, pass) AS spread
FROM passes
GROUP BY ALL
