WITH tops AS (
    SELECT athlete_id, exercise_title, end_time AS achieved_at, max(weight_lbs) AS weight_lbs,
        first(s.reps ORDER BY s.weight_lbs DESC, s.reps DESC NULLS LAST) AS reps
    FROM stored_sets s WHERE exercise_title IS NOT NULL AND s.weight_lbs IS NOT NULL AND end_time IS NOT NULL
    GROUP BY ALL),
records AS (
    FROM tops t WHERE NOT EXISTS (
        FROM tops e WHERE e.athlete_id = t.athlete_id AND e.exercise_title = t.exercise_title
            AND e.achieved_at < t.achieved_at AND e.weight_lbs >= t.weight_lbs))
SELECT *, weight_lbs - lag(weight_lbs) OVER history AS gain_lbs, lead(achieved_at) OVER history AS beaten_at
FROM records WINDOW history AS (PARTITION BY athlete_id, exercise_title ORDER BY achieved_at)
