WITH newest AS @newest_load(raw_sets),
missing AS (
    SELECT athlete_id, set_pk, max(end_time) AS end_time
    FROM @typed(newest, 0) ANTI JOIN stored_sets USING (athlete_id, set_pk) WHERE set_pk IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN end_time IS NULL THEN 'no_end_time' WHEN end_time = mark THEN 'at_mark' ELSE 'late' END AS reason,
    (epoch_us(mark) - epoch_us(end_time)) // 60000000 AS minutes_behind
FROM @marked(missing) WHERE end_time IS NULL OR end_time <= mark
