-- Per athlete in a bronze table, whether it and its gold tables pass their tests, and their sizes.
SELECT athlete_id,
    count(*) = least(count(DISTINCT set_pk), count(start_time), count(end_time)) AS bronze_ok,
    count(DISTINCT (athlete_id, start_time, end_time, title)) = count(DISTINCT start_time)
        AND count(weight_lbs) FILTER (exercise_title IS NULL) = 0 AS gold_ok,
    count(*) AS bronze_rows,
    count(DISTINCT (athlete_id, start_time, end_time, title)) AS sessions,
    count(DISTINCT (athlete_id, exercise_title)) FILTER (weight_lbs IS NOT NULL) AS records,
    count(DISTINCT (athlete_id, date_trunc('week', start_time))) AS weeks,
    sum(weight_lbs * reps) AS total_volume_lbs
FROM $1 GROUP BY athlete_id
