-- The row of cloud, wind and pressure values that wins each location and hour among some extras rows.
SELECT location_id, date, cloudcover, wind_speed_10m, wind_direction_10m, pressure_msl
FROM input
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, date
    ORDER BY
        ingested_at DESC,
        cloudcover DESC NULLS LAST,
        wind_speed_10m DESC NULLS LAST,
        wind_direction_10m DESC NULLS LAST,
        pressure_msl DESC NULLS LAST
) = 1
