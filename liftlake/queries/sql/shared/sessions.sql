-- Session totals of typed rows.
SELECT athlete_id, start_time AS session_start_time, end_time AS session_end_time, title,
    count(*) AS total_sets, sum(weight_lbs * reps) AS total_volume_lbs, sum(reps) AS total_reps,
    sum(duration_seconds) AS total_cardio_duration_seconds, sum(distance_miles) AS total_cardio_distance_miles
FROM $1 GROUP BY ALL
