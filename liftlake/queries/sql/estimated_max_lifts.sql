SELECT athlete_id, exercise_title,
    if(reps = 1, weight_lbs::DOUBLE, (weight_lbs * (30 + reps))::DOUBLE / 30) AS estimated_max_lbs,
    weight_lbs, reps, end_time AS achieved_at
FROM stored_sets WHERE exercise_title IS NOT NULL AND weight_lbs > 0 AND reps BETWEEN 1 AND 12
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, exercise_title ORDER BY estimated_max_lbs DESC, end_time NULLS LAST, weight_lbs DESC) = 1
