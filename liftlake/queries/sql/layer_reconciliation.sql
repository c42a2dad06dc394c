WITH newest AS @newest_load(raw_sets),
exported AS @typed(newest, 0)
SELECT coalesce(e.athlete_id, s.athlete_id) AS athlete_id, coalesce(e.week_start, s.week_start) AS week_start,
    coalesce(e.total_sets, 0) AS export_sets, coalesce(s.total_sets, 0) AS stored_set_count,
    e.total_volume_lbs AS export_volume_lbs, s.total_volume_lbs AS stored_volume_lbs,
    CASE WHEN s.total_sets IS NULL THEN 'export_only' WHEN e.total_sets IS NULL THEN 'stored_only'
         WHEN e.total_sets = s.total_sets AND e.total_volume_lbs IS NOT DISTINCT FROM s.total_volume_lbs THEN 'equal'
         ELSE 'different' END AS state
FROM @weeks(exported) e FULL JOIN @weeks(stored_sets) s
    ON e.athlete_id = s.athlete_id AND e.week_start IS NOT DISTINCT FROM s.week_start
