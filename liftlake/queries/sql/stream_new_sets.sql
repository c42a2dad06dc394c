SELECT * FROM (SELECT DISTINCT athlete_id, start_time, exercise_title, set_index, @key_of(r) AS set_pk FROM raw_sets r)
ANTI JOIN stored_sets USING (athlete_id, set_pk) WHERE set_pk IS NOT NULL
