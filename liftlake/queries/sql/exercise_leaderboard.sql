SELECT exercise_title,
    (row_number() OVER (exercise ORDER BY pr_weight_lbs DESC, achieved_at NULLS LAST, athlete_id))::INTEGER AS place,
    athlete_id, pr_weight_lbs, achieved_at, count(*) OVER exercise AS athletes
FROM @personal_records(stored_sets) WHERE exercise_title IS NOT NULL
WINDOW exercise AS (PARTITION BY exercise_title) QUALIFY place <= 10
