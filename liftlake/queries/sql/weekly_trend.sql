WITH trained AS (FROM @weeks(stored_sets) WHERE week_start IS NOT NULL),
calendar AS (
    SELECT athlete_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS week_start
    FROM trained GROUP BY athlete_id),
series AS (
    SELECT athlete_id, week_start, coalesce(num_workouts, 0) AS num_workouts,
        coalesce(total_volume_lbs, 0) AS volume_lbs
    FROM calendar LEFT JOIN trained USING (athlete_id, week_start))
SELECT *, volume_lbs - lag(volume_lbs) OVER history AS change_lbs,
    avg(volume_lbs) OVER (history ROWS 3 PRECEDING) AS mean_4_weeks_lbs
FROM series WINDOW history AS (PARTITION BY athlete_id ORDER BY week_start)
