WITH passed AS (
    SELECT athlete_id, dt FROM @last_attempts()
    WHERE task IN ('load', 'bronze', 'gold') AND state = 'success' GROUP BY ALL HAVING count(*) = 3),
of_passed AS (FROM raw_sets SEMI JOIN passed USING (athlete_id, dt)),
newest AS @newest_load(of_passed),
moves AS (SELECT athlete_id, max(end_time) AS next_mark, count(*) AS new_rows FROM @past_mark(newest) GROUP BY ALL)
SELECT athlete_id, coalesce(next_mark, last_watermark_ts) AS last_watermark_ts,
    if(next_mark IS NULL, last_run_ts, TIMESTAMP '2026-08-23 03:00:00') AS last_run_ts,
    coalesce(new_rows, rows_loaded_last_run) AS rows_loaded_last_run, next_mark IS NOT NULL AS advanced
FROM load_control LEFT JOIN moves USING (athlete_id)
