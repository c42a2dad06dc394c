-- Each run's first failing stage, from the gate, pending files, admitted rows and merged table.
SELECT *, decision = 'run' AND failed_stage IS NULL AS succeeded
FROM (
    SELECT *, CASE
        WHEN decision = 'skipped' THEN NULL
        WHEN decision = 'error' THEN 'gate'
        WHEN athlete_id IN (SELECT athlete_id FROM $2 WHERE malformed) THEN 'load'
        WHEN athlete_id IN (SELECT athlete_id FROM $3 WHERE set_pk IS NULL) OR NOT bronze_ok THEN 'bronze'
        WHEN NOT gold_ok THEN 'gold' END AS failed_stage
    FROM $1 LEFT JOIN @verdicts($4) USING (athlete_id))
