-- Weekly totals, taken straight from typed rows rather than from sessions.
SELECT athlete_id, date_trunc('week', start_time)::TIMESTAMP AS week_start,
    count(DISTINCT (athlete_id, start_time, end_time, title)) AS num_workouts,
    sum(weight_lbs * reps) AS total_volume_lbs, count(*) AS total_sets,
    sum(duration_seconds) AS total_cardio_duration_seconds, sum(distance_miles) AS total_cardio_distance_miles
FROM $1 GROUP BY ALL
