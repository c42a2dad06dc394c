WITH dated AS (SELECT *, count(*) OVER (PARTITION BY athlete_id, dt) AS uploads FROM @uploads() WHERE dt IS NOT NULL)
SELECT athlete_id, dt, upload_id, uploads, size_bytes, md5(content) AS content_md5 FROM @newest_upload(dated, dt)
