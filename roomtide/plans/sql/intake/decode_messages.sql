WITH messages AS ${parsed_messages}
SELECT topic, partition_no, offset_no, sensor_id, declared_type AS sensor_type, timestamp, number_value, boolean_value,
       CASE declared_type WHEN 'temperature' THEN 'temperature_readings'
                          WHEN 'humidity' THEN 'humidity_readings'
                          WHEN 'motion' THEN 'motion_events' END AS target_table,
       error
FROM messages
WHERE error IS NULL
UNION ALL BY NAME
SELECT topic, partition_no, offset_no, error FROM messages WHERE error IS NOT NULL
