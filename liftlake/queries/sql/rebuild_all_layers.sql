WITH typed AS @typed(raw_sets, 0),
bronze AS @kept(typed)
SELECT w.*,
    bronze_ok AND gold_ok AND athlete_id NOT IN (SELECT athlete_id FROM typed WHERE set_pk IS NULL) AS tests_passed
FROM @weeks(bronze) w JOIN @verdicts(bronze) USING (athlete_id)
