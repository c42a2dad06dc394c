WITH typed AS @typed(raw_sets, 0),
admitted AS @past_mark(raw_sets),
batch AS @kept(admitted),
filtered AS (
    SELECT athlete_id, count(*) AS raw_rows, count(*) FILTER (end_time IS NULL) AS no_end_time,
        count(*) FILTER (end_time <= mark) AS not_past_mark,
        count(*) FILTER (end_time > mark AND set_pk IS NULL) AS no_key,
        count(set_pk) FILTER (end_time > mark) - count(DISTINCT set_pk) FILTER (end_time > mark) AS superseded
    FROM @marked(typed) GROUP BY athlete_id)
SELECT f.*, count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action = 'update') AS updated,
    count(*) FILTER (action = 'unchanged') AS unchanged
FROM filtered f LEFT JOIN @compared(batch) USING (athlete_id) GROUP BY ALL
