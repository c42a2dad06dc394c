-- Number text with a given count of decimals, or null.
CASE WHEN @is_number($1) THEN TRY_CAST(trim($1) AS DECIMAL(38, $2)) END
