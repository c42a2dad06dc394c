SELECT grain, date_trunc(grain, start_time)::DATE AS period_start, whose AS athlete_id,
    count(DISTINCT (s.athlete_id, start_time, end_time, title)) AS num_workouts, count(*) AS total_sets,
    sum(weight_lbs * reps) AS total_volume_lbs, sum(duration_seconds) AS total_cardio_duration_seconds,
    sum(distance_miles) AS total_cardio_distance_miles
FROM (
    SELECT *, unnest(['month', 'month', 'year', 'year']) AS grain, unnest([athlete_id, NULL, athlete_id, NULL]) AS whose
    FROM stored_sets WHERE start_time IS NOT NULL) s
GROUP BY grain, period_start, whose
