WITH newest AS @newest_load(raw_sets),
ends AS (SELECT athlete_id, max(@time_of(end_time)) AS newest_end FROM newest GROUP BY ALL)
SELECT athlete_id, last_watermark_ts, newest_end,
    CASE WHEN last_watermark_ts IS NULL THEN 'unregistered'
         WHEN last_watermark_ts > TIMESTAMP '2026-08-23 03:00:00' THEN 'future'
         WHEN newest_end IS NULL THEN 'no_data'
         WHEN last_watermark_ts < newest_end THEN 'behind'
         WHEN last_watermark_ts > newest_end THEN 'ahead' ELSE 'current' END AS state,
    (DATE '2026-08-23' - last_run_ts::DATE)::INTEGER AS days_since_run
FROM load_control FULL JOIN ends USING (athlete_id)
