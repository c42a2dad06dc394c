WITH typed AS @typed(raw_sets, 0),
loads AS @loads(raw_sets),
seen AS (FROM @best_in_load(typed) JOIN loads USING (athlete_id, dt, _loaded_at)),
cells AS (
    SELECT athlete_id, set_pk, n,
        [title, start_time::TEXT, end_time::TEXT, description, exercise_title, superset_id, exercise_notes,
         set_index::TEXT, set_type, weight_lbs::TEXT, reps::TEXT, (distance_miles + 0.0)::TEXT,
         duration_seconds::TEXT, rpe::TEXT] AS v
    FROM seen),
compared AS (
    SELECT athlete_id, n, set_pk,
        CASE WHEN earlier.v IS NULL THEN 'added' WHEN later.v IS NULL THEN 'removed' ELSE 'edited' END AS change,
        list_filter(@field_names(), lambda name, i: earlier.v[i] IS DISTINCT FROM later.v[i]) AS differing
    FROM cells later FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM cells) earlier USING (athlete_id, set_pk, n))
SELECT athlete_id, dt, _loaded_at, set_pk, change,
    if(change = 'edited', array_to_string(differing, ','), NULL) AS changed_fields
FROM compared JOIN loads USING (athlete_id, n) WHERE n > 1 AND (change <> 'edited' OR len(differing) > 0)
