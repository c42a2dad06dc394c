WITH by_session AS @sessions(stored_sets),
by_exercise AS @personal_records(stored_sets),
by_week AS @weeks(stored_sets)
SELECT athlete_id, * EXCLUDE (athlete_id), max(failing_rows) OVER (PARTITION BY athlete_id) = 0 AS may_commit
FROM (
    SELECT 'gold_session_volume' AS table_name, * FROM @column_tests(by_session, session_start_time, stored_sets)
    UNION ALL SELECT 'gold_personal_records', * FROM @column_tests(by_exercise, exercise_title, stored_sets)
    UNION ALL SELECT 'gold_weekly_totals', * FROM @column_tests(by_week, week_start, stored_sets))
