WITH typed AS @typed(raw_sets, 0),
loads AS @loads(raw_sets),
numbered AS (FROM typed JOIN loads USING (athlete_id, dt, _loaded_at)),
ends AS (SELECT athlete_id, n, greatest(max(end_time), TIMESTAMP '1900-01-01') AS last_end FROM numbered GROUP BY ALL),
marks AS (
    SELECT l.*, coalesce(max(last_end) FILTER (e.n < l.n), TIMESTAMP '1900-01-01') AS mark_before,
        max(last_end) AS mark_after
    FROM loads l JOIN ends e ON e.athlete_id = l.athlete_id AND e.n <= l.n GROUP BY ALL),
admitted AS (
    SELECT athlete_id, n, set_pk, min(n) OVER (PARTITION BY athlete_id, set_pk) AS first_n
    FROM numbered JOIN marks USING (athlete_id, n) WHERE end_time > mark_before)
SELECT m.athlete_id, dt, _loaded_at, if(mark_after > mark_before, 'merged', 'skipped') AS status, mark_before,
    count(*) FILTER (a.n = m.n) AS new_rows,
    count(DISTINCT set_pk) FILTER (a.n = m.n AND first_n = m.n) AS inserted,
    count(DISTINCT set_pk) FILTER (a.n = m.n AND first_n < m.n) AS replaced,
    mark_after, count(DISTINCT set_pk) AS bronze_rows
FROM marks m LEFT JOIN admitted a ON a.athlete_id = m.athlete_id AND a.n <= m.n
GROUP BY ALL
