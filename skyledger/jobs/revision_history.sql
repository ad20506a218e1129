-- The versions of each hour's temperature and precipitation.
WITH loads AS (
    SELECT location_id, date, temperature_2m AS temperature, precipitation, ingested_at
    FROM {raw_rows}
    WHERE date >= TIMESTAMP '2015-01-01' AND temperature_2m BETWEEN -50 AND 50
    QUALIFY row_number() OVER (
        PARTITION BY location_id, date, ingested_at
        ORDER BY
            temperature_2m DESC, rain DESC NULLS LAST, snowfall DESC NULLS LAST, weather_code DESC NULLS LAST,
            soil_temperature_0_to_7cm DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, precipitation DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY lag([temperature, precipitation]) OVER (PARTITION BY location_id, date ORDER BY ingested_at)
        IS DISTINCT FROM [temperature, precipitation]
)
SELECT
    location_id,
    date,
    (row_number() OVER in_order)::INTEGER AS version,
    temperature,
    precipitation,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY location_id, date ORDER BY ingested_at)
