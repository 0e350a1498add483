SELECT sensor_id,
       if(update_id IS NULL, known.type, winner.type) AS type,
       if(update_id IS NULL, known.location, winner.location) AS location,
       if(known.type IS NULL, 'active', status) AS status,
       last_reading,
       if(known.type IS NULL, TIMESTAMP '2025-02-28 18:30:00', created_at) AS created_at,
       if(update_id IS NULL, updated_at, TIMESTAMP '2025-02-28 18:30:00') AS updated_at
FROM sensors AS known FULL JOIN ${winning_updates} AS winner USING (sensor_id)
