WITH RECURSIVE workouts AS @sessions(stored_sets),
pairs AS (
    SELECT DISTINCT x.athlete_id AS a, y.athlete_id AS b
    FROM workouts x JOIN workouts y USING (session_start_time, session_end_time, total_sets, total_volume_lbs)
    WHERE x.title IS NOT DISTINCT FROM y.title),
reach AS (
    SELECT DISTINCT athlete_id AS a, athlete_id AS b FROM stored_sets
    UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a)
SELECT a AS athlete_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
