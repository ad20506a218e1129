-- The monthly summary of the raw table.
SELECT * FROM {months_of(readings)}
