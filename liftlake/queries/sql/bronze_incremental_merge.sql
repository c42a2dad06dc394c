WITH admitted AS @past_mark(raw_sets),
batch AS @kept(admitted)
SELECT * FROM @merged(batch)
