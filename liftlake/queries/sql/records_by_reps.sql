WITH lifts AS (
    SELECT athlete_id, exercise_title, reps, weight_lbs, min(end_time) AS achieved_at
    FROM stored_sets WHERE exercise_title IS NOT NULL AND weight_lbs IS NOT NULL AND reps >= 1 GROUP BY ALL)
SELECT * FROM lifts l WHERE NOT EXISTS (
    FROM lifts o WHERE o.athlete_id = l.athlete_id AND o.exercise_title = l.exercise_title
        AND o.reps >= l.reps AND o.weight_lbs >= l.weight_lbs AND (o.reps > l.reps OR o.weight_lbs > l.weight_lbs))
