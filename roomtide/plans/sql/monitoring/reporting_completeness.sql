WITH gaps AS (
    SELECT sensor_type, sensor_id,
           epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY sensor_type, sensor_id ORDER BY timestamp) AS gap
    FROM (SELECT DISTINCT sensor_type, sensor_id, timestamp FROM ${all_readings} WHERE sensor_id IS NOT NULL)
), judged AS (
    SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY sensor_type, sensor_id) AS usual_gap_us FROM gaps
)
SELECT sensor_type, sensor_id, count(*) AS received, usual_gap_us, max(gap) AS longest_gap_us,
       sum(greatest((2 * gap + usual_gap_us) // (2 * usual_gap_us) - 1, 0))::BIGINT AS missed,
       100 * received / (received + missed) AS completeness
FROM judged
GROUP BY sensor_type, sensor_id, usual_gap_us
