-- The raw table with NaN as null.
SELECT
    location_id,
    timezone('UTC', date) AS date,
    if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
    if(isnan(rain), NULL, rain) AS rain,
    if(isnan(snowfall), NULL, snowfall) AS snowfall,
    if(isnan(weather_code), NULL, weather_code) AS weather_code,
    if(isnan(soil_temperature_0_to_7cm), NULL, soil_temperature_0_to_7cm) AS soil_temperature_0_to_7cm,
    if(isnan(relative_humidity_2m), NULL, relative_humidity_2m) AS relative_humidity_2m,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    timezone('UTC', ingested_at) AS ingested_at
FROM weather_data
