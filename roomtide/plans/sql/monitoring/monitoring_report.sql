WITH performance AS (
    SELECT 'performance' AS component,
           coalesce(max(COLUMNS(['readings_per_second', 'avg_processing_time', 'avg_batch_size', 'error_count'])), 0)
    FROM ${performance_summary}
    WHERE run_id = (SELECT max_by(run_id, batch_id) FROM batch_log)
), quality AS (
    SELECT 'quality/' || sensor_type AS component, total_readings, error_rate, missing_rate, out_of_range_rate
    FROM ${quality_report}
), figures AS (
    SELECT * FROM (UNPIVOT performance ON COLUMNS(* EXCLUDE component) INTO NAME metric_name VALUE metric_value)
    UNION ALL
    SELECT * FROM (UNPIVOT quality ON COLUMNS(* EXCLUDE component) INTO NAME metric_name VALUE metric_value)
    UNION ALL
    SELECT 'partition/' || table_name || strftime(timestamp, '_p%Y_%m'), 'row_count', count(*)
    FROM ${all_readings}
    GROUP BY ALL
)
SELECT TIMESTAMP '2025-02-28 18:30:00' AS timestamp, *,
       CASE WHEN metric_name = 'avg_processing_time' AND metric_value > 1 THEN 'degraded'
            WHEN metric_name = 'error_rate' AND metric_value > 100 THEN 'degraded'
            ELSE 'ok' END AS status
FROM figures
