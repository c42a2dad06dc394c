WITH gaps AS (
    SELECT *, date_diff('day', lag(week_start) OVER (PARTITION BY athlete_id ORDER BY week_start), week_start) // 7 - 1
        AS idle
    FROM @weeks(stored_sets) WHERE week_start IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (idle IS DISTINCT FROM 0) OVER (PARTITION BY athlete_id ORDER BY week_start) AS streak
    FROM gaps)
SELECT athlete_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INTEGER AS weeks,
    sum(num_workouts)::BIGINT AS num_workouts, first(idle ORDER BY week_start)::INTEGER AS idle_weeks_before,
    row_number() OVER (PARTITION BY athlete_id ORDER BY count(*) DESC, streak) = 1 AS is_longest
FROM numbered GROUP BY athlete_id, streak
