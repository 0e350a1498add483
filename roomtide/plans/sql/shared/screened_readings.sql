-- Raw readings with the "verdict" of validation and the "outcome" of ingest.
WITH payloads AS (
    SELECT reading_id, batch_id, received_at, payload AS text FROM raw_readings
), typed AS (
    SELECT *, CASE WHEN contains(sensor_id, 'temp_sensor') THEN 'temperature'
                   WHEN contains(sensor_id, 'humidity_sensor') THEN 'humidity'
                   WHEN contains(sensor_id, 'motion_sensor') THEN 'motion' END AS sensor_type
    FROM ${parsed_payloads}
), validated AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN sensor_id IS NULL THEN 'missing_field'
                   WHEN sensor_type IS NULL THEN 'unknown_type'
                   WHEN NOT has_time_and_value THEN 'missing_field'
                   WHEN number_value IS NULL AND boolean_value IS NULL THEN 'wrong_type'
                   WHEN sensor_type = 'temperature' AND (number_value BETWEEN 15 AND 30) IS NOT TRUE THEN 'out_of_range'
                   WHEN sensor_type = 'humidity' AND (number_value BETWEEN 30 AND 70) IS NOT TRUE THEN 'out_of_range'
                   ELSE 'valid' END AS verdict
    FROM typed
)
SELECT *, CASE WHEN verdict <> 'valid' THEN verdict
               WHEN timestamp IS NULL THEN 'bad_timestamp'
               WHEN sensor_type = 'motion' AND boolean_value IS NULL THEN 'bad_value'
               WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unregistered'
               ELSE 'stored' END AS outcome
FROM validated
