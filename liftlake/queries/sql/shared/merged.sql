-- The stored table after upserting a batch.
SELECT * FROM $1
UNION ALL BY NAME
SELECT * FROM stored_sets ANTI JOIN $1 USING (athlete_id, set_pk)
