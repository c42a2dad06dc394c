WITH cells AS (
    SELECT dt, column_name, t, CASE
        WHEN t IS NULL THEN 'null' WHEN t = '' THEN 'empty'
        WHEN CASE WHEN column_name LIKE '%time' THEN @time_of(t) IS NULL
                  WHEN column_name = 'distance_miles' THEN @double_of(t) IS NULL
                  ELSE @decimal_of(t, 0) IS NULL END THEN 'unreadable' ELSE 'readable' END AS kind
    FROM raw_sets UNPIVOT INCLUDE NULLS (
        t FOR column_name IN (
            start_time, end_time, set_index, weight_lbs, reps, distance_miles, duration_seconds, rpe))),
commonest AS (
    SELECT dt, column_name, t AS commonest_unreadable FROM cells WHERE kind = 'unreadable' GROUP BY dt, column_name, t
    QUALIFY row_number() OVER (PARTITION BY dt, column_name ORDER BY count(*) DESC, t) = 1)
SELECT dt, column_name, count(*) FILTER (kind = 'null') AS null_values,
    count(*) FILTER (kind = 'empty') AS empty_values,
    count(*) FILTER (kind = 'readable') AS readable_values,
    count(*) FILTER (kind = 'unreadable') AS unreadable_values,
    commonest_unreadable
FROM cells LEFT JOIN commonest USING (dt, column_name) GROUP BY ALL
