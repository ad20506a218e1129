-- The raw rows of all good daily answers.
SELECT * EXCLUDE (hour_index, cloudcover, wind_speed_10m, wind_direction_10m, pressure_msl)
FROM {answer_rows_of(checked_bodies_of(opened_envelopes))}
