WITH loads AS @loads(raw_sets),
held AS (
    SELECT DISTINCT athlete_id, n, @key_of(r) AS set_pk
    FROM raw_sets r JOIN loads USING (athlete_id, dt, _loaded_at)),
unrepeated AS (
    FROM held h WHERE NOT EXISTS (FROM held o WHERE o.athlete_id = h.athlete_id AND o.set_pk = h.set_pk AND o.n > h.n))
SELECT athlete_id, dt, _loaded_at, count(set_pk) AS newest_copies,
    count(set_pk) = 0 AND n < max(n) OVER (PARTITION BY athlete_id) AS expirable
FROM loads LEFT JOIN unrepeated USING (athlete_id, n) GROUP BY athlete_id, dt, _loaded_at, n
