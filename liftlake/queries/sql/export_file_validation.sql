WITH files AS (
    SELECT *, if(sound, [len(record) <> 14 FOR record IN records], NULL) AS wrong, @field_names() AS fields
    FROM @exports())
SELECT athlete_id, path,
    CASE WHEN NOT sound THEN 'bad_quoting' WHEN malformed THEN 'bad_width' ELSE 'ok' END AS verdict,
    CASE WHEN NOT sound THEN NULL WHEN names IS NULL THEN 'missing' WHEN names = fields THEN 'expected'
         WHEN list_sort(names) = list_sort(fields) THEN 'reordered' ELSE 'different' END AS header,
    len(wrong) AS records, len([1 FOR w IN wrong IF w]) AS bad_records,
    list_position(wrong, true)::BIGINT AS first_bad_record
FROM files
