-- The rows of each athlete's newest load.
SELECT * FROM $1 QUALIFY rank() OVER (PARTITION BY athlete_id ORDER BY _loaded_at DESC, dt DESC) = 1
