WITH ranked AS (
    SELECT *, count(*) OVER (period ORDER BY value) AS at_or_below, count(*) OVER period AS reading_count
    FROM (
        SELECT sensor_type, 'day' AS grain, timestamp::DATE AS period_start, value FROM ${climate_readings}
        UNION ALL
        SELECT sensor_type, 'month', date_trunc('month', timestamp)::DATE, value FROM ${climate_readings}
    )
    WINDOW period AS (PARTITION BY sensor_type, grain, period_start)
)
SELECT sensor_type, grain, period_start, reading_count,
       min(value::DOUBLE) FILTER (100 * at_or_below >= 5 * reading_count) AS p05,
       min(value::DOUBLE) FILTER (100 * at_or_below >= 50 * reading_count) AS p50,
       min(value::DOUBLE) FILTER (100 * at_or_below >= 95 * reading_count) AS p95
FROM ranked
GROUP BY ALL
