WITH RECURSIVE titled AS (FROM raw_sets WHERE exercise_title IS NOT NULL),
sets AS (
    SELECT DISTINCT athlete_id, n, exercise_title AS name, start_time, set_index, weight_lbs, reps
    FROM titled JOIN @loads(titled) USING (athlete_id, dt, _loaded_at)),
present AS (SELECT DISTINCT athlete_id, n, name FROM sets),
links AS (
    SELECT x.athlete_id, x.name AS a, y.name AS b
    FROM sets x JOIN sets y ON x.athlete_id = y.athlete_id AND y.n = x.n + 1 AND x.start_time = y.start_time
        AND (x.set_index, x.weight_lbs, x.reps) IS NOT DISTINCT FROM (y.set_index, y.weight_lbs, y.reps)
    WHERE NOT EXISTS (FROM present p WHERE p.athlete_id = x.athlete_id AND p.n = y.n AND p.name = x.name)
      AND NOT EXISTS (FROM present p WHERE p.athlete_id = x.athlete_id AND p.n = x.n AND p.name = y.name)),
pairs AS (FROM links UNION SELECT athlete_id, b, a FROM links),
reach AS (
    FROM pairs
    UNION SELECT r.athlete_id, r.a, p.b FROM reach r JOIN pairs p ON r.athlete_id = p.athlete_id AND r.b = p.a)
SELECT r.athlete_id, a AS exercise_title, first(b ORDER BY n DESC, b) AS current_title, count(DISTINCT b) AS titles
FROM reach r JOIN present p ON p.athlete_id = r.athlete_id AND p.name = r.b GROUP BY ALL
