-- The extras table with NaN as null.
SELECT
    location_id,
    timezone('UTC', date) AS date,
    if(isnan(cloudcover), NULL, cloudcover) AS cloudcover,
    if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m,
    if(isnan(wind_direction_10m), NULL, wind_direction_10m) AS wind_direction_10m,
    if(isnan(pressure_msl), NULL, pressure_msl) AS pressure_msl,
    timezone('UTC', ingested_at) AS ingested_at
FROM weather_extras
