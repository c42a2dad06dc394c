WITH timed AS (
    SELECT *, if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000, NULL) AS took
    FROM task_runs)
SELECT dt, task, count(*) AS attempts, count(*) FILTER (state = 'failed') AS failures,
    count(*) FILTER (attempt > 1) AS retries, quantile_cont(took, 0.5) AS median_seconds,
    quantile_cont(took, 0.95) AS p95_seconds, max(took) AS longest_seconds
FROM timed GROUP BY dt, task
