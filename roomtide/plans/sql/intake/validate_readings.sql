SELECT reading_id, sensor_id, sensor_type, verdict = 'valid' AS is_valid,
       CASE verdict
           WHEN 'malformed' THEN 'Malformed JSON'
           WHEN 'missing_field' THEN 'Missing required fields'
           WHEN 'unknown_type' THEN 'Invalid sensor type'
           WHEN 'wrong_type' THEN 'Invalid value type'
           WHEN 'out_of_range'
               THEN 'Value out of range ' || if(sensor_type = 'temperature', '[15.0, 30.0]', '[30.0, 70.0]')
       END AS error
FROM ${screened_readings}
