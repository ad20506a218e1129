-- The hours of all good direct answers.
SELECT * EXCLUDE (ingested_at) FROM {answer_rows_of(checked_bodies_of(direct_answers))}
