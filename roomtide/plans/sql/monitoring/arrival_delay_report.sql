SELECT sensor_type, timestamp::DATE AS day, count(*) AS reading_count, count(*) - count(delay) AS unknown_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 1000000) AS slow_count,
       count(*) FILTER (created_at >= time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE)
           AS missed_window_count,
       list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS median_delay_us,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay_us
FROM (SELECT *, epoch_us(created_at) - epoch_us(timestamp) AS delay FROM ${all_readings})
GROUP BY ALL
