-- Rows with their athlete's mark.
SELECT r.*, coalesce(c.last_watermark_ts, TIMESTAMP '1900-01-01') AS mark
FROM $1 r LEFT JOIN load_control c USING (athlete_id)
