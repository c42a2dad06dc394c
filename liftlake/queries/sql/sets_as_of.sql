WITH earlier AS (FROM raw_sets WHERE _loaded_at <= TIMESTAMP '2026-07-20'),
newest AS @newest_load(earlier),
typed AS @typed(newest, 0)
SELECT athlete_id, set_pk, weight_lbs, reps, distance_miles, duration_seconds, rpe FROM @best_in_load(typed)
