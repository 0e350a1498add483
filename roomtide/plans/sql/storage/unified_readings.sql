SELECT printf(
           '%08x-%04x-8000-8000-%012x',
           list_position(['temperature', 'humidity', 'motion'], sensor_type) - 1,
           (readings.id >> 48) & 65535,
           readings.id & 281474976710655
       ) AS id,
       sensor_type, readings.id AS source_id, sensor_id, location, timestamp, level::DOUBLE AS value,
       CASE sensor_type WHEN 'temperature' THEN 'celsius' WHEN 'humidity' THEN 'percent' ELSE 'boolean' END AS unit
FROM ${all_readings} AS readings JOIN ${rooms} USING (sensor_id)
