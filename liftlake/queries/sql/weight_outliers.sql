SELECT athlete_id, exercise_title, set_pk, end_time, weight_lbs, median(weight_lbs::DOUBLE) OVER exercise AS median_lbs,
    weight_lbs = max(weight_lbs) OVER exercise AS is_record
FROM stored_sets WHERE exercise_title IS NOT NULL AND weight_lbs > 0
WINDOW exercise AS (PARTITION BY athlete_id, exercise_title)
QUALIFY count(*) OVER exercise >= 5 AND weight_lbs > 3 * median_lbs
