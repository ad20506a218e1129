-- The hours with several raw rows.
SELECT
    location_id,
    date,
    count(*) AS row_count,
    count(DISTINCT ingested_at) AS loads,
    count(DISTINCT [
        temperature_2m, rain, snowfall, weather_code, soil_temperature_0_to_7cm, relative_humidity_2m, precipitation
    ]) AS variants,
    min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature
FROM {raw_rows}
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
