WITH typed AS @typed(raw_sets, 0),
tried AS (SELECT *, unnest([1, 7, 14, 28, 91, 364]) AS lookback_days FROM @marked(typed) WHERE set_pk IS NOT NULL),
merged AS (
    SELECT athlete_id, set_pk, lookback_days, end_time <= mark AS from_lookback
    FROM tried WHERE end_time > mark - to_days(lookback_days)
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, set_pk, lookback_days ORDER BY _loaded_at DESC, dt DESC, end_time DESC) = 1),
behind AS (
    SELECT DISTINCT athlete_id, set_pk, lookback_days,
        EXISTS (FROM stored_sets s WHERE s.athlete_id = t.athlete_id AND s.set_pk = t.set_pk) AS known,
        EXISTS (FROM @newest_load(typed) n WHERE n.athlete_id = t.athlete_id AND n.set_pk = t.set_pk) AS exported
    FROM tried t WHERE end_time <= mark)
SELECT lookback_days,
    count(*) FILTER (from_lookback AND NOT known) AS recovered_sets,
    count(*) FILTER (from_lookback AND NOT known AND NOT exported) AS only_in_older_loads,
    count(*) FILTER (from_lookback IS NULL AND NOT known) AS still_missed_sets,
    count(*) FILTER (from_lookback AND known) AS remerged_sets
FROM behind LEFT JOIN merged USING (athlete_id, set_pk, lookback_days) GROUP BY ALL
