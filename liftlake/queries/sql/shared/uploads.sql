-- The uploads with their run date, size and whether a load would take their path.
SELECT *, strlen(content) AS size_bytes, regexp_full_match(path, '.*dt=.*/export[.]csv') AS is_export,
    CASE WHEN NOT regexp_matches(path, 'dt=0000-..-../export[.]csv$')
         THEN TRY_CAST(regexp_extract(path, 'dt=(\d{4}-\d\d-\d\d)/export[.]csv$', 1) AS DATE) END AS dt
FROM landing_files
