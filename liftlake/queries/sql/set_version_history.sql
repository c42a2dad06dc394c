WITH typed AS @typed(raw_sets, 0),
loads AS @loads(raw_sets),
seen AS (
    SELECT athlete_id, set_pk, weight_lbs, reps, distance_miles, duration_seconds, rpe, n,
        n - row_number() OVER (
            PARTITION BY athlete_id, set_pk, weight_lbs, reps, distance_miles, duration_seconds, rpe
            ORDER BY n) AS island
    FROM @best_in_load(typed) JOIN loads USING (athlete_id, dt, _loaded_at)),
versions AS (SELECT * EXCLUDE (n), min(n) AS first_n, max(n) AS last_n FROM seen GROUP BY ALL)
SELECT v.athlete_id, v.set_pk,
    (row_number() OVER (PARTITION BY v.athlete_id, v.set_pk ORDER BY first_n))::INTEGER AS version,
    v.weight_lbs, v.reps, v.distance_miles, v.duration_seconds, v.rpe,
    opening._loaded_at AS valid_from, closing._loaded_at AS valid_to,
    CASE WHEN again.n IS NOT NULL THEN 'edit' WHEN closing.n IS NOT NULL THEN 'removal' END AS ended_by
FROM versions v
JOIN loads opening ON opening.athlete_id = v.athlete_id AND opening.n = first_n
LEFT JOIN loads closing ON closing.athlete_id = v.athlete_id AND closing.n = last_n + 1
LEFT JOIN seen again ON again.athlete_id = v.athlete_id AND again.set_pk = v.set_pk AND again.n = last_n + 1
