SELECT DISTINCT sensor_id, declared_type AS sensor_type, timestamp, number_value, boolean_value
FROM ${parsed_messages}
WHERE error IS NULL
  AND (number_value IS NOT NULL OR boolean_value IS NOT NULL)
  AND timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
