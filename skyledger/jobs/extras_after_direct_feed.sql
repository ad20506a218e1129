-- The extras table with those hours of the direct answers that have cloud, wind or pressure.
SELECT * FROM {extras_rows}
UNION ALL BY NAME
SELECT * FROM {answer_rows_of(checked_bodies_of(direct_answers))}
WHERE coalesce(cloudcover, wind_speed_10m, wind_direction_10m, pressure_msl) IS NOT NULL
