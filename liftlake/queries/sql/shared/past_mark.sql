-- The typed raw rows that end after their athlete's mark.
WITH all_typed AS @typed($1, 0)
SELECT * EXCLUDE (mark) FROM @marked(all_typed) WHERE end_time > mark
