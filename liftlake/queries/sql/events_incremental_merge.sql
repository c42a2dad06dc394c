SELECT user_id, event_type, event_id, ts, value, props,
    CASE WHEN ts <= TIMESTAMP '2024-01-24' THEN 'keep'
         WHEN min(ts) OVER per_key <= TIMESTAMP '2024-01-24' THEN 'update' ELSE 'insert' END AS action
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
WINDOW per_key AS (PARTITION BY user_id, event_type)
QUALIFY row_number() OVER (per_key ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1
