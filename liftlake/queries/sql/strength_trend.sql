WITH points AS (
    SELECT athlete_id, exercise_title, start_time::DATE - DATE '2025-01-01' AS x, max(weight_lbs)::DOUBLE AS y
    FROM stored_sets WHERE exercise_title IS NOT NULL AND start_time IS NOT NULL AND weight_lbs IS NOT NULL
    GROUP BY ALL)
SELECT athlete_id, exercise_title, count(*) AS points, 7 * regr_slope(y, x) AS lbs_per_week,
    regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 28) AS projected_lbs
FROM points GROUP BY athlete_id, exercise_title HAVING count(*) >= 3
