-- One row per good one of some checked answers and array position, with local time turned into UTC.
WITH clocks AS (
    SELECT
        response_id,
        location_id,
        timezone AS zone,
        timezone('UTC', fetched_at) AS ingested_at,
        unnest(range(json_array_length(hourly, '$.time')::BIGINT))::INTEGER AS hour_index,
        strptime(unnest(json_extract_string(hourly, '$.time[*]')), '%Y-%m-%dT%H:%M') AS clock,
        unnest(try_cast(hourly -> 'temperature_2m' AS DOUBLE[])) AS temperature_2m,
        unnest(try_cast(hourly -> 'rain' AS DOUBLE[])) AS rain,
        unnest(try_cast(hourly -> 'snowfall' AS DOUBLE[])) AS snowfall,
        unnest(try_cast(hourly -> 'weather_code' AS DOUBLE[])) AS weather_code,
        unnest(try_cast(hourly -> 'soil_temperature_0_to_7cm' AS DOUBLE[])) AS soil_temperature_0_to_7cm,
        unnest(try_cast(hourly -> 'relative_humidity_2m' AS DOUBLE[])) AS relative_humidity_2m,
        unnest(try_cast(hourly -> 'precipitation' AS DOUBLE[])) AS precipitation,
        unnest(try_cast(hourly -> 'cloudcover' AS DOUBLE[])) AS cloudcover,
        unnest(try_cast(hourly -> 'wind_speed_10m' AS DOUBLE[])) AS wind_speed_10m,
        unnest(try_cast(hourly -> 'wind_direction_10m' AS DOUBLE[])) AS wind_direction_10m,
        unnest(try_cast(hourly -> 'pressure_msl' AS DOUBLE[])) AS pressure_msl
    FROM input
    WHERE refusal IS NULL AND fault IS NULL
), guesses AS (
    SELECT *, timezone(zone, clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_previous_offset
    FROM clocks
    WHERE hour_index IS NOT NULL
)
SELECT
    response_id,
    hour_index,
    location_id,
    timezone('UTC', if(timezone(zone, by_previous_offset) = clock, by_previous_offset, timezone(zone, clock))) AS date,
    * EXCLUDE (response_id, hour_index, location_id, zone, clock, by_previous_offset, ingested_at),
    ingested_at
FROM guesses
