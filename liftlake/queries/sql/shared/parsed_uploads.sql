-- The uploads to an export path, with their header names and their records as lists of values.
WITH stripped AS (
    SELECT * EXCLUDE (content), regexp_replace(content, '^\x{FEFF}', '') AS body FROM @uploads() WHERE is_export),
split AS (
    SELECT * EXCLUDE (body),
        regexp_full_match(body || ',', '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*') AS sound,
        regexp_matches(ltrim(body, e'\r\n'), '^("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*(\r?\n|$)')
            AND regexp_matches(body, '^(\r?\n)*[^\r\n]') AS has_header,
        [regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM stripped)
SELECT * EXCLUDE (lines),
    [@unquoted(f) FOR f IN lines[1]] AS names,
    [[CASE WHEN f <> '' THEN nullif(@unquoted(f), '\N') END FOR f IN line] FOR line IN lines[2:]] AS records,
    NOT sound OR len([1 FOR line IN lines[2:] IF len(line) <> 14]) > 0 AS malformed
FROM split
