-- The data records of parsed files, with their fields bound by position.
SELECT upload_id, athlete_id, record_number, v[1] AS title, v[2] AS start_time, v[3] AS end_time,
    v[4] AS description, v[5] AS exercise_title, v[6] AS superset_id, v[7] AS exercise_notes, v[8] AS set_index,
    v[9] AS set_type, v[10] AS weight_lbs, v[11] AS reps, v[12] AS distance_miles, v[13] AS duration_seconds,
    v[14] AS rpe, dt
FROM @records($1)
