-- One typed row per key and load.
SELECT * FROM $1 WHERE set_pk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, set_pk, dt, _loaded_at
    ORDER BY end_time DESC NULLS LAST, title, start_time, description, exercise_title, superset_id,
        exercise_notes, set_index, set_type, weight_lbs, reps, distance_miles, duration_seconds, rpe) = 1
