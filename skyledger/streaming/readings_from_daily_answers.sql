-- The clean hourly table made from all daily answers.
SELECT * EXCLUDE (soil_temperature) FROM {readings_of(daily_rows)}
