WITH headers AS (
    SELECT names, count(*) AS files, count(DISTINCT athlete_id) AS athletes, min(dt) AS first_dt, max(dt) AS last_dt
    FROM @exports() WHERE has_header GROUP BY names),
compared AS (SELECT *, @field_names() AS fields FROM headers)
SELECT array_to_string(names, ',') AS header, names = fields AS is_expected,
    coalesce(array_to_string([f FOR f IN fields IF NOT list_contains(names, f)], ','), '') AS missing_fields,
    files, athletes, first_dt, last_dt
FROM compared
