SELECT * EXCLUDE (row_count), max(failing_rows) OVER (PARTITION BY athlete_id) = 0 AS may_continue
FROM (
    FROM @column_tests(stored_sets, set_pk, stored_sets)
    UNION ALL FROM @column_tests(stored_sets, start_time, stored_sets) WHERE check_name = 'not_null'
    UNION ALL FROM @column_tests(stored_sets, end_time, stored_sets) WHERE check_name = 'not_null')
