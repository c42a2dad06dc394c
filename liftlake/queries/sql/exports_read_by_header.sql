WITH files AS (FROM @exports() WHERE sound AND list_contains(names, 'end_time'))
SELECT athlete_id, path, record_number,
    @by_name(title) AS title,
    @by_name(start_time) AS start_time,
    @by_name(end_time) AS end_time,
    @by_name(description) AS description,
    @by_name(exercise_title) AS exercise_title,
    @by_name(superset_id) AS superset_id,
    @by_name(exercise_notes) AS exercise_notes,
    @by_name(set_index) AS set_index,
    @by_name(set_type) AS set_type,
    @by_name(weight_lbs) AS weight_lbs,
    @by_name(reps) AS reps,
    @by_name(distance_miles) AS distance_miles,
    @by_name(duration_seconds) AS duration_seconds,
    @by_name(rpe) AS rpe
FROM @records(files) WHERE len(v) = len(names)
