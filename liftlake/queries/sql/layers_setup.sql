SELECT * FROM load_control
UNION ALL
SELECT athlete_id, TIMESTAMP '1900-01-01', NULL, 0
FROM (
    SELECT athlete_id FROM raw_sets
    UNION SELECT athlete_id FROM stored_sets
    UNION SELECT athlete_id FROM landing_files)
ANTI JOIN load_control USING (athlete_id)
