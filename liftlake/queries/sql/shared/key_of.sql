-- The key of a raw row.
CASE WHEN $1.start_time IS NOT NULL AND $1.exercise_title IS NOT NULL AND $1.set_index IS NOT NULL
     THEN md5(concat_ws('|', $1.start_time, $1.exercise_title, $1.set_index)) END
