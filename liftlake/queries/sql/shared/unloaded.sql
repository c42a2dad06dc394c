-- The files that the load history lacks.
SELECT * FROM $1 ANTI JOIN load_history USING (athlete_id, path, size_bytes, modified_at)
