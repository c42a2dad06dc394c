SELECT athlete_id, session_start_time, count(*) AS sessions, count(DISTINCT [title]) AS titles,
    count(DISTINCT [session_end_time]) AS end_times, min(session_end_time) AS earliest_end,
    max(session_end_time) AS latest_end, sum(total_sets)::BIGINT AS total_sets
FROM @sessions(stored_sets) WHERE session_start_time IS NOT NULL GROUP BY ALL HAVING count(*) > 1
