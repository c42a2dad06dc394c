SELECT *, set_pk IS NULL AS null_key, start_time IS NULL AS null_start, end_time IS NULL AS null_end,
    count(set_pk) OVER (PARTITION BY athlete_id, set_pk) > 1 AS repeated_key
FROM stored_sets QUALIFY null_key OR null_start OR null_end OR repeated_key
