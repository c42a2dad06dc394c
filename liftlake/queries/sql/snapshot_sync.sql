WITH newest AS @newest_load(raw_sets),
typed AS @typed(newest, 0),
batch AS @kept(typed)
SELECT * FROM @compared(batch) WHERE action <> 'unchanged'
UNION ALL BY NAME
SELECT DISTINCT athlete_id, set_pk, 'delete' AS action
FROM stored_sets SEMI JOIN raw_sets USING (athlete_id) ANTI JOIN batch USING (athlete_id, set_pk)
WHERE set_pk IS NOT NULL
