-- The greatest weight per athlete and exercise, its earliest end, and the most repetitions then.
WITH heaviest AS (FROM $1 QUALIFY weight_lbs = max(weight_lbs) OVER (PARTITION BY athlete_id, exercise_title)),
earliest AS (
    FROM heaviest
    QUALIFY end_time IS NOT DISTINCT FROM min(end_time) OVER (PARTITION BY athlete_id, exercise_title))
SELECT athlete_id, exercise_title, weight_lbs AS pr_weight_lbs, max(reps) AS pr_reps, end_time AS achieved_at
FROM earliest GROUP BY ALL
