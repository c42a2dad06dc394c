WITH steps AS (
    SELECT unnest(names) AS task, generate_subscripts(names, 1) AS place
    FROM (SELECT ['scrape', 'upload', 'gate', 'load', 'bronze', 'gold', 'commit'] AS names)),
runs AS (
    SELECT athlete_id, dt, count(*) - count(DISTINCT task) AS retries, min(started_at) AS started_at,
        max(ended_at) AS ended_at
    FROM task_runs JOIN steps USING (task) GROUP BY ALL),
states AS (
    SELECT r.*, s.task, s.place, a.state, coalesce(a.state IN ('success', 'marked_success', 'skipped'), false) AS done,
        bool_or(a.state = 'skipped') OVER (PARTITION BY r.athlete_id, r.dt) AS any_skipped
    FROM runs r JOIN steps s ON true
    LEFT JOIN @last_attempts() a ON (a.athlete_id, a.dt, a.task) = (r.athlete_id, r.dt, s.task))
SELECT athlete_id, dt,
    CASE WHEN done THEN if(any_skipped, 'skipped', 'succeeded')
         WHEN state IN ('failed', 'upstream_failed') THEN 'failed' ELSE 'unfinished' END AS status,
    if(done, NULL, task) AS resume_at, retries, started_at, ended_at
FROM states QUALIFY row_number() OVER (PARTITION BY athlete_id, dt ORDER BY done, place) = 1
