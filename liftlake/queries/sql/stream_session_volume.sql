WITH typed AS @typed(raw_sets, 0),
bronze AS @kept(typed)
SELECT * FROM @sessions(bronze)
