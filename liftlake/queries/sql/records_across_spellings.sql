WITH RECURSIVE suggestions AS @title_suggestions(),
reached(exercise_title, title) AS (
    SELECT exercise_title, suggested_title FROM suggestions
    UNION SELECT r.exercise_title, s.suggested_title FROM reached r JOIN suggestions s ON s.exercise_title = r.title),
ends AS (FROM reached WHERE title IN (SELECT exercise_title FROM suggestions WHERE exercise_title = suggested_title)),
renamed AS (
    SELECT athlete_id, ends.title AS exercise_title, weight_lbs, reps, end_time
    FROM stored_sets LEFT JOIN ends USING (exercise_title))
SELECT * FROM @personal_records(renamed)
