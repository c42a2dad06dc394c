WITH admitted AS @past_mark(raw_sets),
batch AS @kept(admitted),
bronze AS @merged(batch),
moved AS (FROM batch UNION ALL BY NAME FROM stored_sets SEMI JOIN batch USING (athlete_id, set_pk))
SELECT t.athlete_id, t.week_start, coalesce(a.num_workouts, 0) AS num_workouts, a.total_volume_lbs,
    coalesce(a.total_sets, 0) AS total_sets, a.total_cardio_duration_seconds, a.total_cardio_distance_miles,
    coalesce(b.total_sets, 0) AS sets_before
FROM @weeks(moved) t
LEFT JOIN @weeks(bronze) a ON a.athlete_id = t.athlete_id AND a.week_start IS NOT DISTINCT FROM t.week_start
LEFT JOIN @weeks(stored_sets) b ON b.athlete_id = t.athlete_id AND b.week_start IS NOT DISTINCT FROM t.week_start
