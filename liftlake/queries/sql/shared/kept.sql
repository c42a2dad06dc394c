-- One typed row per key, that of the newest load.
SELECT * EXCLUDE (dt, _loaded_at) FROM @best_in_load($1)
QUALIFY row_number() OVER (PARTITION BY athlete_id, set_pk ORDER BY _loaded_at DESC, dt DESC NULLS LAST) = 1
