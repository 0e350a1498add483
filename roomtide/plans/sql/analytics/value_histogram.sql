WITH binned AS (
    SELECT sensor_type, strftime(timestamp, '%Y-%m') AS month, highest - lowest AS last_bin,
           CASE WHEN value < lowest THEN -1
                WHEN value > highest THEN last_bin
                WHEN value = highest THEN last_bin - 1
                ELSE floor(value - lowest)::INT END AS bin
    FROM ${climate_readings}
), bins AS (
    SELECT sensor_type, month, unnest(generate_series(-1, last_bin))::INT AS bin, total
    FROM (SELECT sensor_type, month, last_bin, count(*) AS total FROM binned GROUP BY ALL)
)
SELECT sensor_type, month, bin, count(last_bin) AS reading_count, count(last_bin) / total AS share
FROM bins LEFT JOIN binned USING (sensor_type, month, bin)
GROUP BY sensor_type, month, bin, total
