SELECT reading_id, batch_id, sensor_type, outcome FROM ${screened_readings}
