WITH admitted AS @past_mark(raw_sets),
batch AS @kept(admitted),
bronze AS @merged(batch),
athletes AS (SELECT DISTINCT athlete_id FROM raw_sets),
started AS (
    SELECT athlete_id, max(end_time) AS next_mark, count(*) = count(set_pk) AS keyed FROM admitted GROUP BY ALL),
written AS (
    SELECT athlete_id, count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action <> 'insert') AS replaced
    FROM @compared(batch) GROUP BY ALL),
done AS (
    FROM started JOIN written USING (athlete_id) JOIN @verdicts(bronze) USING (athlete_id)
    WHERE keyed AND bronze_ok AND gold_ok)
SELECT athlete_id,
    CASE WHEN next_mark IS NOT NULL THEN 'succeeded'
         WHEN athlete_id IN (SELECT athlete_id FROM started) THEN 'failed' ELSE 'skipped' END AS status,
    coalesce(next_mark, mark) AS last_watermark_ts, inserted, replaced, bronze_rows, total_volume_lbs
FROM @marked(athletes) LEFT JOIN done USING (athlete_id)
