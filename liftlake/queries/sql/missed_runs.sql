WITH served AS (
    SELECT DISTINCT athlete_id, dt - dayofweek(dt)::INTEGER AS due FROM task_runs WHERE dt <= DATE '2026-08-23'),
sundays AS (
    SELECT athlete_id, max(due) AS last_served,
        unnest(generate_series(min(due), DATE '2026-08-23', INTERVAL 7 DAY))::DATE AS due
    FROM served GROUP BY athlete_id),
missed AS (
    SELECT *, due - 7 * (row_number() OVER (PARTITION BY athlete_id ORDER BY due))::INTEGER AS stretch
    FROM sundays ANTI JOIN served USING (athlete_id, due)
    WHERE due + INTERVAL 3 HOUR < TIMESTAMP '2026-08-23 03:00:00')
SELECT athlete_id, min(due) AS first_missed, max(due) AS last_missed, count(*)::INTEGER AS runs_missed,
    bool_and(due > last_served) AS ongoing
FROM missed GROUP BY athlete_id, stretch
