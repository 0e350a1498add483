-- The metrics of the readings in "windowed", per sensor and window_start. Whole hundredths keep the rounding exact.
WITH sums AS (
    SELECT sensor_type, sensor_id, window_start, min(level) AS lowest, max(level) AS highest, count(*) AS n,
           sum((level * 100)::HUGEINT) AS total, sum((level * 100)::HUGEINT * (level * 100)::HUGEINT) AS squares
    FROM windowed
    GROUP BY ALL
)
SELECT sensor_id,
       replace(sensor_type, 'temperature', 'temp') || '_' || figure AS metric_name,
       (CASE figure
            WHEN 'min' THEN lowest
            WHEN 'max' THEN highest
            WHEN 'avg' THEN (sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.01
            WHEN 'std' THEN floor(sqrt((n * squares - total * total) / greatest(n * (n - 1), 1)) + 0.5)::BIGINT * 0.01
            WHEN 'rate' THEN ((200 * total + n) // (2 * n))::BIGINT * 0.01
        END)::DECIMAL(10, 2) AS value,
       window_start,
       window_start + INTERVAL 5 MINUTE AS window_end
FROM (
    SELECT *, unnest(CASE WHEN sensor_type = 'motion' THEN ['rate'] ELSE ['min', 'max', 'avg', 'std'] END) AS figure
    FROM sums
)
