WITH RECURSIVE spans AS MATERIALIZED (
    SELECT athlete_id, row_number() OVER () AS id, session_start_time AS s, session_end_time AS e, total_sets
    FROM @sessions(stored_sets) WHERE session_end_time > session_start_time),
pairs AS (
    SELECT x.id AS a, y.id AS b FROM spans x JOIN spans y ON x.athlete_id = y.athlete_id AND x.s < y.e AND y.s < x.e),
reach AS (FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a)
SELECT athlete_id, min(s) AS group_start, max(e) AS group_end, count(*) AS sessions,
    sum(total_sets)::BIGINT AS total_sets
FROM spans JOIN (SELECT a AS id, min(b) AS chain FROM reach GROUP BY a) USING (id)
GROUP BY athlete_id, chain HAVING count(*) > 1
