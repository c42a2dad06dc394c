-- Both data tests of column $2 in table $1, for every athlete in $3.
SELECT a.athlete_id, check_name, '$2' AS column_name,
    (SELECT count(*) FROM $1 t WHERE t.athlete_id = a.athlete_id) AS row_count,
    CASE check_name
        WHEN 'not_null' THEN (SELECT count(*) FROM $1 t WHERE t.athlete_id = a.athlete_id AND $2 IS NULL)
        ELSE (SELECT count(*) FROM (SELECT athlete_id FROM $1 GROUP BY athlete_id, $2 HAVING count($2) > 1) t
              WHERE t.athlete_id = a.athlete_id)
    END AS failing_rows
FROM (SELECT DISTINCT athlete_id, unnest(['unique', 'not_null']) AS check_name FROM $3) a
