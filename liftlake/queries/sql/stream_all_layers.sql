WITH sound_files AS (FROM @parsed_uploads() WHERE NOT malformed),
accepted AS @unloaded(sound_files),
ranked AS (SELECT upload_id, row_number() OVER (ORDER BY modified_at, upload_id) AS _loaded_at FROM accepted),
loaded AS (SELECT * EXCLUDE (upload_id, record_number) FROM @by_position(accepted) JOIN ranked USING (upload_id)),
typed AS @typed(loaded, 0),
batch AS @kept(typed),
bronze AS @merged(batch)
SELECT w.*,
    bronze_ok AND gold_ok AND athlete_id NOT IN (SELECT athlete_id FROM typed WHERE set_pk IS NULL) AS tests_passed
FROM @weeks(bronze) w JOIN @verdicts(bronze) USING (athlete_id)
