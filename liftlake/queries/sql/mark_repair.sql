SELECT athlete_id, last_watermark_ts AS old_mark,
    greatest(TIMESTAMP '1900-01-01', (
        SELECT max(end_time) FROM stored_sets s
        WHERE s.athlete_id = c.athlete_id AND end_time <= TIMESTAMP '2026-08-23 03:00:00')) AS new_mark
FROM load_control c WHERE last_watermark_ts > TIMESTAMP '2026-08-23 03:00:00'
