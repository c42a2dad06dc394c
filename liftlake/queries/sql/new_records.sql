WITH admitted AS @past_mark(raw_sets),
batch AS @kept(admitted),
standing AS (
    SELECT athlete_id, exercise_title, max(weight_lbs) AS previous_weight_lbs
    FROM @marked(stored_sets) WHERE end_time IS NULL OR end_time <= mark GROUP BY ALL)
SELECT * EXCLUDE (pr_reps) FROM @personal_records(batch) LEFT JOIN standing USING (athlete_id, exercise_title)
WHERE previous_weight_lbs IS NULL OR pr_weight_lbs > previous_weight_lbs
