-- The raw table with the hours of the direct answers.
SELECT * FROM {raw_rows} UNION ALL BY NAME SELECT * FROM {answer_rows_of(checked_bodies_of(direct_answers))}
