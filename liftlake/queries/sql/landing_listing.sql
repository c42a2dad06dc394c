WITH files AS @uploads()
SELECT athlete_id, path, dt, size_bytes, modified_at,
    CASE WHEN NOT is_export THEN 'ignored'
         WHEN upload_id NOT IN (SELECT upload_id FROM @unloaded(files)) THEN 'loaded'
         WHEN EXISTS (FROM load_history h WHERE h.athlete_id = f.athlete_id AND h.path = f.path) THEN 'changed'
         ELSE 'new' END AS status
FROM @newest_upload(files, path) f
