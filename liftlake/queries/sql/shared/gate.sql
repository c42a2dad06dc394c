-- The decision on each athlete's newest export.
WITH newest AS @newest_upload($1, athlete_id),
ends AS (
    SELECT athlete_id, @time_of(t) AS ended
    FROM (SELECT athlete_id, @by_name(end_time) AS t FROM @records(newest))),
probed AS (
    SELECT athlete_id, path, mark, malformed OR count(ended) < any_value(len(records)) AS bad,
        max(ended) AS latest, count(*) FILTER (ended > mark) AS later
    FROM @marked(newest) LEFT JOIN ends USING (athlete_id) GROUP BY athlete_id, path, mark, malformed)
SELECT athlete_id, path, mark, if(bad, NULL, latest) AS max_end_time, if(bad, NULL, later) AS new_rows,
    CASE WHEN bad THEN 'error' WHEN later > 0 THEN 'run' ELSE 'skipped' END AS decision
FROM probed
