-- One row per data record of parsed files, with its values in the list v.
SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS record_number, unnest(records) AS v FROM $1
