WITH files AS @exports(),
gated AS @gate(files),
pending AS @unloaded(files),
loaded AS @raw_after_load(pending),
admitted AS @past_mark(loaded),
batch AS @kept(admitted),
bronze AS @merged(batch),
runs AS @outcomes(gated, pending, admitted, bronze)
SELECT r.athlete_id,
    CASE WHEN r.succeeded THEN 'succeeded' WHEN r.decision = 'skipped' THEN 'skipped' ELSE 'failed' END AS status,
    r.failed_stage,
    coalesce(s.max_end_time, r.mark) AS last_watermark_ts,
    coalesce(s.new_rows, c.rows_loaded_last_run, 0) AS rows_loaded_last_run,
    if(r.succeeded, coalesce(s.bronze_rows, 0), NULL) AS bronze_rows,
    if(r.succeeded, coalesce(s.sessions, 0), NULL) AS sessions,
    if(r.succeeded, coalesce(s.records, 0), NULL) AS records,
    if(r.succeeded, coalesce(s.weeks, 0), NULL) AS weeks,
    s.total_volume_lbs
FROM runs r
LEFT JOIN (FROM runs WHERE succeeded) s USING (athlete_id)
LEFT JOIN load_control c USING (athlete_id)
