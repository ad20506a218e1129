-- The monthly summary of the CSV extracts, each stretch of time counted once.
WITH gaps AS (
    SELECT
        file_id,
        location_id,
        least(6, epoch(date - lag(date) OVER (PARTITION BY file_id, location_id ORDER BY date)) / 3600) AS step
    FROM {loaded_extract_rows}
), steps AS (
    SELECT file_id, location_id, step
    FROM gaps
    WHERE step > 0
    GROUP BY file_id, location_id, step
    QUALIFY row_number() OVER (PARTITION BY file_id, location_id ORDER BY count(*) DESC, step DESC) = 1
), once AS (
    SELECT *
    FROM {loaded_extract_rows}
    WHERE temperature_2m BETWEEN -50 AND 50
    QUALIFY row_number() OVER (
        PARTITION BY location_id, date
        ORDER BY
            file_id DESC,
            temperature_2m DESC,
            rain DESC NULLS LAST,
            snowfall DESC NULLS LAST,
            sunshine_duration DESC NULLS LAST,
            soil_temperature_0_to_7cm DESC NULLS LAST,
            weather_code DESC NULLS LAST,
            relative_humidity_2m DESC NULLS LAST,
            precipitation DESC NULLS LAST
    ) = 1
), timed AS (
    SELECT *, least(step, epoch(date - lag(date) OVER (PARTITION BY location_id ORDER BY date)) / 3600) AS covered
    FROM once JOIN steps USING (file_id, location_id)
)
SELECT
    location_id,
    date_trunc('month', date)::TIMESTAMP AS date_month,
    sum(covered) AS hours,
    sum(rain * covered / step) AS total_rain,
    sum(snowfall * covered / step) AS total_snowfall,
    sum(sunshine_duration * covered / step) / 3600 AS sunshine_hours,
    max(weather_code) AS max_weather_code,
    weighted_avg(temperature_2m, covered) AS avg_temperature,
    sum(relative_humidity_2m * covered) / sum(covered) FILTER (relative_humidity_2m IS NOT NULL) AS avg_humidity
FROM timed
GROUP BY ALL
