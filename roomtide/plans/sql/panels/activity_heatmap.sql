WITH cells AS (
    SELECT location, strftime(hour, '%H:00') AS hour_label, avg(activity_rate) AS rate
    FROM ${location_motion}
    WHERE location IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT location, unnest((SELECT list(DISTINCT hour_label) FROM cells)) AS hour_label
    FROM (SELECT DISTINCT location FROM cells)
)
SELECT location, hour_label, coalesce(rate, 0) AS activity_rate FROM grid LEFT JOIN cells USING (location, hour_label)
