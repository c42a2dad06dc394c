WITH typed AS @typed(raw_sets, 0),
admitted AS (SELECT * EXCLUDE (mark) FROM @marked(typed) WHERE end_time > mark - INTERVAL 14 DAY),
batch AS @kept(admitted),
changes AS (FROM @compared(batch) WHERE action <> 'unchanged')
SELECT * EXCLUDE (mark), end_time <= mark AS from_lookback FROM @marked(changes)
