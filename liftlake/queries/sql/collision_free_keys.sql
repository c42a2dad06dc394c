WITH sound_files AS (FROM @exports() WHERE NOT malformed),
newest AS @newest_upload(sound_files, athlete_id),
blocks AS (
    SELECT *, @key_of(r) AS set_pk,
        row_number() OVER (PARTITION BY athlete_id, start_time ORDER BY record_number)
        - row_number() OVER (PARTITION BY athlete_id, start_time, exercise_title ORDER BY record_number) AS block
    FROM @by_position(newest) r WHERE set_pk IS NOT NULL)
SELECT athlete_id, record_number, set_pk,
    (dense_rank() OVER (PARTITION BY athlete_id, start_time, exercise_title ORDER BY block))::INTEGER AS occurrence,
    md5(concat_ws('|', start_time, exercise_title, set_index, nullif(occurrence, 1))) AS new_set_pk
FROM blocks
