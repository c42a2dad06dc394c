-- The text that a written CSV field stands for.
CASE WHEN starts_with($1, '"') THEN replace(regexp_replace($1, '(?s)^"(.*)"$', '\1'), '""', '"') ELSE $1 END
