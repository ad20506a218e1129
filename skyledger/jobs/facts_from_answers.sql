-- The fact table of a newly set up target.
SELECT * FROM {facts_of(readings_of(rows_from_answers))}
