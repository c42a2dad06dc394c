-- The newest of the uploads in $1 per athlete and value of $2.
SELECT * FROM $1
QUALIFY row_number() OVER (PARTITION BY athlete_id, $2 ORDER BY modified_at DESC, upload_id DESC) = 1
