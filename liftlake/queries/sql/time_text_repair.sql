WITH texts AS (
    SELECT time_text, count(*) AS occurrences,
        trim(regexp_replace(time_text, '[\x{202F}\x{A0}]', ' ', 'g'), ' ') AS t
    FROM (SELECT unnest([start_time, end_time]) AS time_text FROM raw_sets)
    WHERE time_text IS NOT NULL AND @time_of(time_text) IS NULL GROUP BY time_text),
tried AS (
    SELECT *, @time_of(t) AS spacing,
        CASE WHEN regexp_full_match(t, '\d{1,2} [A-Za-z]{3} \d{4}, \d\d:\d\d') AND NOT contains(t, '0000')
             THEN try_strptime(t, '%-d %b %Y, %H:%M') END AS day_first,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND NOT contains(t, '0000')
             THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS iso
    FROM texts)
SELECT time_text, occurrences,
    CASE WHEN spacing IS NOT NULL THEN 'spacing' WHEN day_first IS NOT NULL THEN 'day_first'
         WHEN iso IS NOT NULL THEN 'iso' ELSE 'unknown' END AS form,
    coalesce(spacing, day_first, iso) AS repaired
FROM tried
