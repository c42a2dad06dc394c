WITH typed AS @typed(raw_sets, 0),
batch AS @kept(typed)
SELECT * FROM @merged(batch)
