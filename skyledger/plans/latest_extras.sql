-- The winning rows of the extras table.
SELECT * FROM {latest_extras_of(extras_rows)}
