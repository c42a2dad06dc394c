WITH typed AS @typed(raw_sets, 0)
SELECT time_bucket(INTERVAL 15 MINUTE, _loaded_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (end_time > mark) AS past_mark, count(*) FILTER (set_pk IS NULL) AS no_key,
    count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS bad_time, max(end_time) AS max_end_time
FROM @marked(typed) GROUP BY ALL
