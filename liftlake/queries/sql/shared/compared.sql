-- A batch with what each row would do to the stored table.
WITH stored_keys AS (SELECT athlete_id, set_pk, count(*) AS copies FROM stored_sets GROUP BY ALL),
identical AS (SELECT athlete_id, set_pk, true AS same FROM (FROM $1 INTERSECT FROM stored_sets))
SELECT b.*, CASE WHEN copies IS NULL THEN 'insert' WHEN copies = 1 AND same THEN 'unchanged' ELSE 'update' END AS action
FROM $1 b LEFT JOIN stored_keys USING (athlete_id, set_pk) LEFT JOIN identical USING (athlete_id, set_pk)
