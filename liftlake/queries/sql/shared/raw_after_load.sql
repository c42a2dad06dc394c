-- The raw table with the records of the pending files in $1 as its newest loads.
SELECT * FROM raw_sets
UNION ALL BY NAME
SELECT * EXCLUDE (upload_id, record_number), TIMESTAMP 'infinity' AS _loaded_at FROM @by_position($1)
