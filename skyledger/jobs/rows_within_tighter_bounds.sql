-- The raw rows that the dev target's temperature bounds let through.
SELECT * FROM {raw_rows} WHERE temperature_2m BETWEEN -35 AND 35
