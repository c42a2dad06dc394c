WITH sound_files AS (FROM @parsed_uploads() WHERE NOT malformed),
accepted AS @unloaded(sound_files)
SELECT upload_id, athlete_id, dt, * EXCLUDE (upload_id, athlete_id, dt, record_number) FROM @by_position(accepted)
