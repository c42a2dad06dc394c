-- The time that export text names, or null.
CASE WHEN regexp_full_match($1, '[A-Za-z]{3} \d{1,2}, \d{4}, (0?[1-9]|1[0-2]):\d\d [AaPp][Mm]')
      AND NOT contains($1, ' 0000,')
     THEN try_strptime($1, '%b %-d, %Y, %-I:%M %p') END
