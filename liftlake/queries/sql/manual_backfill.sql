WITH files AS @exports(),
gated AS @gate(files),
pending AS @unloaded(files),
loaded AS @raw_after_load(pending),
admitted AS @past_mark(loaded),
batch AS @kept(admitted),
bronze AS @merged(batch),
by_hand AS (
    SELECT athlete_id FROM @newest_upload(files, athlete_id) JOIN @last_attempts() USING (athlete_id, dt)
    WHERE task = 'upload' AND state = 'marked_success')
SELECT * REPLACE (if(action = 'insert', 'insert', 'update') AS action)
FROM @compared(batch)
WHERE athlete_id IN (FROM by_hand)
  AND athlete_id IN (SELECT athlete_id FROM @outcomes(gated, pending, admitted, bronze) WHERE succeeded)
