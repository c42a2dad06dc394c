SELECT athlete_id, exercise_title, max(distance_miles) AS farthest_miles,
    first(end_time ORDER BY distance_miles DESC, end_time NULLS LAST) AS farthest_at,
    max(duration_seconds) FILTER (duration_seconds > 0) AS longest_seconds,
    min(duration_seconds::DOUBLE / distance_miles) FILTER (duration_seconds > 0) AS best_seconds_per_mile
FROM stored_sets WHERE exercise_title IS NOT NULL AND isfinite(distance_miles) AND distance_miles > 0 GROUP BY ALL
