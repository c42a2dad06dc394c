WITH typed AS @typed(raw_sets, 0)
SELECT * FROM @kept(typed)
