-- One row per sound range answer and point of its time axis.
WITH cells AS (
    SELECT * EXCLUDE (items), unnest(range(len(items))) AS position, nullif(unnest(items), 'NaN') AS value
    FROM (
        SELECT series_id, location_id, fetched_at, start_s, step_s, unnest(variables) AS name, unnest(series_values) AS items
        FROM {checked_series}
        WHERE verdict = 'ok'
    )
)
SELECT
    location_id,
    make_timestamp((start_s + position * step_s) * 1000000) AS date,
    max(value) FILTER (name = 'temperature_2m') AS temperature_2m,
    max(value) FILTER (name = 'rain') AS rain,
    max(value) FILTER (name = 'snowfall') AS snowfall,
    max(value) FILTER (name = 'weather_code') AS weather_code,
    max(value) FILTER (name = 'soil_temperature_0_to_7cm') AS soil_temperature_0_to_7cm,
    max(value) FILTER (name = 'relative_humidity_2m') AS relative_humidity_2m,
    max(value) FILTER (name = 'precipitation') AS precipitation,
    timezone('UTC', fetched_at) AS ingested_at,
    max(value) FILTER (name = 'sunshine_duration') AS sunshine_duration,
    bool_or(name IS NOT DISTINCT FROM 'sunshine_duration') AS has_sunshine,
    series_id,
    step_s
FROM cells
GROUP BY ALL
