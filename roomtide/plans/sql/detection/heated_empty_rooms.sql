WITH observed AS (
    SELECT location, date_trunc('hour', timestamp) AS hour, NOT bool_or(detected) AS empty,
           sum(value) > 21 * count(value) AS warm, avg(value) - 21 AS excess
    FROM ${all_readings} JOIN ${rooms} USING (sensor_id)
    WHERE sensor_type = 'motion' OR (sensor_type = 'temperature' AND value BETWEEN 15 AND 30)
    GROUP BY ALL
    HAVING count(value) > 0 AND count(detected) > 0
)
SELECT location, hour::DATE AS day, count(*) AS observed_hours, count(*) FILTER (empty) AS empty_hours,
       count(*) FILTER (empty AND warm) AS heated_empty_hours, sum(if(empty AND warm, excess, 0)) AS excess_degree_hours
FROM observed
GROUP BY ALL
