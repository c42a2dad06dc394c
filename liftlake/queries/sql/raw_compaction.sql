SELECT * EXCLUDE (dt, _loaded_at), count(*) AS copies, count(DISTINCT (dt, _loaded_at)) AS loads,
    min(dt) AS first_dt, max(dt) AS last_dt, max(_loaded_at) AS last_loaded_at
FROM raw_sets GROUP BY ALL
