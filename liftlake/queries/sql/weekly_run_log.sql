WITH files AS @exports(),
gated AS @gate(files),
pending AS @unloaded(files),
loaded AS @raw_after_load(pending),
admitted AS @past_mark(loaded),
batch AS @kept(admitted),
bronze AS @merged(batch),
runs AS (
    SELECT athlete_id, coalesce(dt, DATE '2026-08-23') AS dt, decision, failed_stage,
        ['scrape', 'upload', 'gate', 'load', 'bronze', 'gold', 'commit'] AS tasks
    FROM @outcomes(gated, pending, admitted, bronze) JOIN files USING (athlete_id, path)),
steps AS (SELECT *, unnest(tasks) AS task FROM runs)
SELECT athlete_id, dt, task, coalesce(l.attempt, 0) + 1 AS attempt,
    CASE WHEN task IN ('scrape', 'upload') THEN 'marked_success'
         WHEN task = failed_stage THEN 'failed'
         WHEN list_position(tasks, task) > list_position(tasks, failed_stage) THEN 'upstream_failed'
         WHEN decision = 'skipped' AND task <> 'gate' THEN 'skipped'
         ELSE 'success' END AS state
FROM steps LEFT JOIN @last_attempts() l USING (athlete_id, dt, task)
WHERE task NOT IN ('scrape', 'upload') OR coalesce(l.state, '') NOT IN ('success', 'marked_success')
