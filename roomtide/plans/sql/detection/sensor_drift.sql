WITH daily AS (
    SELECT sensor_type, sensor_id, timestamp::DATE AS day, avg(value) AS mean
    FROM ${climate_readings}
    WHERE sensor_id IS NOT NULL AND plausible
    GROUP BY ALL
)
SELECT sensor_type, sensor_id, count(*) AS day_count, min(day) AS first_day, max(day) AS last_day,
       if(abs(regr_slope(mean, days_past_last)) < 1e-9, 0, regr_slope(mean, days_past_last)) AS slope_per_day,
       regr_intercept(mean, days_past_last) AS fitted_last
FROM (SELECT *, day - max(day) OVER (PARTITION BY sensor_type, sensor_id) AS days_past_last FROM daily)
GROUP BY sensor_type, sensor_id
HAVING day_count >= 5
