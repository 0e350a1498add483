WITH routed AS (
    SELECT topic, partition_no, offset_no, sensor_type,
           CASE WHEN error IS NOT NULL THEN 'undecodable'
                WHEN number_value IS NULL AND boolean_value IS NULL THEN 'bad_value'
                WHEN sensor_type = 'motion' AND boolean_value IS NULL THEN 'bad_value'
                WHEN sensor_type IN ('temperature', 'humidity') AND (abs(number_value) < 999.995) IS NOT TRUE
                    THEN 'bad_value'
                WHEN target_table IS NULL THEN 'point_only'
                WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unregistered'
                ELSE 'stored' END AS outcome
    FROM ${decode_messages}
)
SELECT *, (outcome = 'stored')::BIGINT AS table_rows, (outcome IN ('stored', 'point_only'))::BIGINT AS points
FROM routed
