-- Each exercise title with the most used title at most one edit from it, found pair by pair.
WITH titles AS (
    SELECT exercise_title, count(*) AS set_count,
        trim(regexp_replace(lower(nfc_normalize(exercise_title)), '[[:space:]]+', ' ', 'g'), ' ') AS plain
    FROM stored_sets WHERE exercise_title IS NOT NULL GROUP BY exercise_title),
cut AS (
    SELECT *, [substr(plain, 1, i - 1) || substr(plain, i + 1) FOR i IN range(1, length(plain) + 1)] AS shorter
    FROM titles)
SELECT a.exercise_title, a.set_count, b.exercise_title AS suggested_title, (a.plain <> b.plain)::INTEGER AS edits
FROM cut a JOIN cut b ON abs(length(a.plain) - length(b.plain)) <= 1
WHERE a.plain = b.plain OR list_contains(a.shorter, b.plain) OR list_contains(b.shorter, a.plain)
   OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.shorter, b.shorter)], true)
QUALIFY row_number() OVER (PARTITION BY a.exercise_title ORDER BY b.set_count DESC, b.exercise_title) = 1
