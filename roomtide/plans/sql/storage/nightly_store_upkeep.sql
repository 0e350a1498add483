WITH stored AS (
    SELECT sensor_type, id, sensor_id, timestamp, level, false AS ingested FROM ${all_readings}
    UNION ALL
    SELECT sensor_type, reading_id, sensor_id, timestamp, coalesce(value, detected::INT), true FROM ${ingest_readings}
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_type, sensor_id, timestamp ORDER BY id DESC, ingested DESC) AS age,
           CASE WHEN sensor_id LIKE 'test_%' THEN 'purged'
                WHEN timestamp < TIMESTAMP '2025-02-28 18:30:00' - to_days(if(sensor_type = 'motion', 7, 30))
                    THEN 'expired'
                WHEN sensor_id IS NOT NULL AND age > 1 THEN 'compacted'
                ELSE 'kept' END AS fate
    FROM stored
)
SELECT sensor_type, strftime(timestamp, '%Y-%m') AS month,
       count(*) FILTER (NOT ingested) AS rows_loaded, count(*) FILTER (ingested) AS rows_ingested,
       count(*) FILTER (fate = 'purged') AS rows_purged, count(*) FILTER (fate = 'expired') AS rows_expired,
       count(*) FILTER (fate = 'compacted') AS rows_compacted, count(*) FILTER (fate = 'kept') AS rows_kept,
       coalesce(sum(level) FILTER (fate = 'kept'), 0)::DECIMAL(20, 2) AS value_sum
FROM judged
GROUP BY ALL
