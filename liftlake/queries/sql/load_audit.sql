WITH loads AS (
    SELECT athlete_id, dt, _loaded_at, n, count(*) AS row_count, count(*) - count(DISTINCT r) AS repeated_rows,
        min(@time_of(end_time)) AS first_end, max(@time_of(end_time)) AS last_end
    FROM raw_sets r JOIN @loads(raw_sets) USING (athlete_id, dt, _loaded_at) GROUP BY ALL)
SELECT l.* EXCLUDE (n), l.row_count - p.row_count AS row_change,
    coalesce(l.first_end > p.first_end, false) AS lost_history,
    EXISTS (FROM loads o WHERE o.athlete_id = l.athlete_id AND o.n < l.n AND o.dt > l.dt) AS out_of_order
FROM loads l LEFT JOIN loads p ON p.athlete_id = l.athlete_id AND p.n = l.n - 1
