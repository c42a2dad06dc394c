WITH files AS @exports(),
accepted AS (FROM @unloaded(files) QUALIFY NOT bool_or(malformed) OVER (PARTITION BY athlete_id))
SELECT * EXCLUDE (upload_id, record_number), TIMESTAMP '2026-08-23 03:00:00' AS _loaded_at FROM @by_position(accepted)
