-- The row that wins each location and hour among some raw rows.
SELECT
    location_id,
    date,
    temperature_2m AS temperature,
    rain,
    snowfall,
    weather_code,
    soil_temperature_0_to_7cm AS soil_temperature,
    relative_humidity_2m AS humidity,
    precipitation,
    ingested_at
FROM input
WHERE date >= TIMESTAMP '2015-01-01' AND temperature_2m BETWEEN -50 AND 50
QUALIFY row_number() OVER (
    PARTITION BY location_id, date
    ORDER BY
        ingested_at DESC,
        temperature_2m DESC,
        rain DESC NULLS LAST,
        snowfall DESC NULLS LAST,
        weather_code DESC NULLS LAST,
        soil_temperature_0_to_7cm DESC NULLS LAST,
        relative_humidity_2m DESC NULLS LAST,
        precipitation DESC NULLS LAST
) = 1
