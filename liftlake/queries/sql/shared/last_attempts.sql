-- The last attempt at each task of each run.
SELECT * FROM task_runs
QUALIFY row_number() OVER (PARTITION BY athlete_id, dt, task ORDER BY attempt DESC, attempt_id DESC) = 1
