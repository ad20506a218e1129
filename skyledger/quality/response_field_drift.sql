-- The keys of the direct answers' hourly objects.
WITH objects AS (
    SELECT fetched_at, json_extract(try_cast(body AS JSON), '$.hourly') AS hourly
    FROM direct_responses
    WHERE status_code = 200 AND json_type(hourly) = 'OBJECT'
), fields AS (
    SELECT fetched_at, key AS field, if(type = 'ARRAY', json_type(value, '$[*]'), []) AS kinds
    FROM objects, json_each(hourly)
)
SELECT
    field,
    field IN (
        'time', 'temperature_2m', 'rain', 'snowfall', 'weather_code', 'soil_temperature_0_to_7cm',
        'relative_humidity_2m', 'precipitation', 'cloudcover', 'wind_speed_10m', 'wind_direction_10m', 'pressure_msl'
    ) AS known,
    count(*) AS responses,
    sum(len(kinds))::BIGINT AS entries,
    sum(len(list_filter(kinds, lambda kind: kind = 'NULL')))::BIGINT AS null_entries,
    timezone('UTC', min(fetched_at)) AS first_seen,
    timezone('UTC', max(fetched_at)) AS last_seen
FROM fields
GROUP BY field
