SELECT *, top_weight_lbs - lag(top_weight_lbs) OVER (PARTITION BY athlete_id, exercise_title ORDER BY week_start)
    AS top_weight_change
FROM (
    SELECT athlete_id, exercise_title, date_trunc('week', start_time)::TIMESTAMP AS week_start,
        count(*) AS working_sets, sum(weight_lbs * reps) AS volume_lbs, max(weight_lbs) AS top_weight_lbs,
        avg(rpe) AS mean_rpe
    FROM stored_sets
    WHERE start_time IS NOT NULL AND exercise_title IS NOT NULL AND set_type IS DISTINCT FROM 'warmup' GROUP BY ALL)
