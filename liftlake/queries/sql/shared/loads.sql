-- The loads among raw rows, numbered from each athlete's oldest.
SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY _loaded_at, dt) AS n
FROM (SELECT DISTINCT athlete_id, dt, _loaded_at FROM $1)
