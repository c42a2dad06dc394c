WITH typed AS @typed(raw_sets, 2)
SELECT * FROM @kept(typed)
