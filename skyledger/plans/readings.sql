-- The readings of the raw table.
SELECT * FROM {readings_of(raw_rows)}
