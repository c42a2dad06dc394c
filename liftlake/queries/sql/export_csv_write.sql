SELECT athlete_id, dt, nullif(COLUMNS(* EXCLUDE (athlete_id, dt, _loaded_at)), '\N')
FROM raw_sets QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY athlete_id, dt)
