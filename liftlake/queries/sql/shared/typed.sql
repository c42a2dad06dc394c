-- Raw rows keyed and typed, with a given count of decimals in weight and effort.
SELECT r.athlete_id, @key_of(r) AS set_pk, r.* EXCLUDE (athlete_id) REPLACE (
    @time_of(r.start_time) AS start_time,
    @time_of(r.end_time) AS end_time,
    nullif(r.description, '') AS description,
    nullif(r.superset_id, '') AS superset_id,
    nullif(r.exercise_notes, '') AS exercise_notes,
    @decimal_of(r.set_index, 0) AS set_index,
    @decimal_of(r.weight_lbs, $2) AS weight_lbs,
    @decimal_of(r.reps, 0) AS reps,
    @double_of(r.distance_miles) AS distance_miles,
    @decimal_of(r.duration_seconds, 0) AS duration_seconds,
    @decimal_of(r.rpe, $2) AS rpe)
FROM $1 r
