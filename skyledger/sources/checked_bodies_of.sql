-- Some answers with the fault of their body, if any. Their column `optional` lists the optional variables.
WITH documents AS (
    SELECT
        *,
        try_cast(body AS JSON) AS document,
        json_extract(document, '$.hourly') AS hourly,
        [
            'temperature_2m', 'rain', 'snowfall', 'weather_code',
            'soil_temperature_0_to_7cm', 'relative_humidity_2m', 'precipitation'
        ] AS required
    FROM input
), arrays AS (
    SELECT response_id, name, list_contains(optional, name) AS is_optional, json_extract(hourly, '$.' || name) AS items
    FROM documents, unnest(['time'] || required || optional) AS names (name)
), faults AS (
    SELECT
        response_id,
        bool_or(NOT is_optional AND json_type(items) IS DISTINCT FROM 'ARRAY') AS lacks_array,
        count(DISTINCT json_array_length(items)) FILTER (json_type(items) = 'ARRAY') > 1 AS is_ragged,
        bool_or(json_type(items) NOT IN ('ARRAY', 'NULL') OR len(list_filter(
            json_extract(items, '$[*]'),
            lambda item: CASE
                WHEN name <> 'time' THEN json_type(item) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                ELSE (strftime(try_strptime(item ->> '$', '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = (item ->> '$')) IS NOT TRUE
            END
        )) > 0) AS has_bad_value
    FROM arrays
    GROUP BY ALL
)
SELECT
    documents.*,
    CASE
        WHEN body IS NOT NULL AND json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_type(hourly) IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
        WHEN lacks_array THEN 'missing_variable'
        WHEN is_ragged THEN 'unequal_lengths'
        WHEN has_bad_value THEN 'bad_value'
    END AS fault
FROM documents JOIN faults USING (response_id)
