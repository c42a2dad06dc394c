-- Number text as a finite double, or null.
CASE WHEN @is_number($1) AND isfinite(TRY_CAST(trim($1) AS DOUBLE)) THEN TRY_CAST(trim($1) AS DOUBLE) END
