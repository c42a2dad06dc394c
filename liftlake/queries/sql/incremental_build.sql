WITH admitted AS @past_mark(raw_sets),
batch AS @kept(admitted),
bronze AS @merged(batch),
everyone AS (SELECT athlete_id FROM raw_sets UNION SELECT athlete_id FROM stored_sets),
by_session AS @sessions(bronze),
by_exercise AS @personal_records(bronze),
by_week AS @weeks(bronze),
tests AS (
    SELECT 'bronze' AS table_name, * REPLACE (failing_rows + (
        SELECT count(*) FROM admitted r
        WHERE r.athlete_id = k.athlete_id AND set_pk IS NULL AND check_name = 'not_null') AS failing_rows)
    FROM @column_tests(bronze, set_pk, everyone) k
    UNION ALL SELECT 'bronze', * FROM @column_tests(bronze, start_time, everyone) WHERE check_name = 'not_null'
    UNION ALL SELECT 'bronze', * FROM @column_tests(bronze, end_time, everyone) WHERE check_name = 'not_null'
    UNION ALL SELECT 'gold_session_volume', * FROM @column_tests(by_session, session_start_time, everyone)
    UNION ALL SELECT 'gold_personal_records', * FROM @column_tests(by_exercise, exercise_title, everyone)
    UNION ALL SELECT 'gold_weekly_totals', * FROM @column_tests(by_week, week_start, everyone)),
gated AS (
    SELECT *, table_name <> 'bronze'
        AND bool_or(table_name = 'bronze' AND failing_rows > 0) OVER (PARTITION BY athlete_id) AS skipped
    FROM tests)
SELECT athlete_id, table_name, check_name, column_name, if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, failing_rows) AS failing_rows,
    CASE WHEN skipped THEN 'skipped' WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM gated
