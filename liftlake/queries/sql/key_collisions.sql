SELECT athlete_id, dt, _loaded_at, @key_of(r) AS set_pk, min(exercise_title) AS exercise_title, count(*) AS copies,
    count(DISTINCT r) AS variants, if(count(DISTINCT r) = 1, 'repeat', 'collision') AS kind
FROM raw_sets r WHERE set_pk IS NOT NULL GROUP BY ALL HAVING count(*) > 1
