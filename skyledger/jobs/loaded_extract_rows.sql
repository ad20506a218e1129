-- The good lines of the CSV extracts, typed.
WITH split AS (
    SELECT file_id, location_id, string_split(rtrim(line, chr(13)), ',') AS fields
    FROM extract_lines
    WHERE regexp_full_match(
        line,
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-][01]\d:[0-5]\d(,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?){8}\r?'
    )
)
SELECT
    file_id,
    location_id,
    timezone('UTC', try_cast(fields[1] AS TIMESTAMPTZ)) AS date,
    try_cast(fields[2] AS DOUBLE) AS temperature_2m,
    try_cast(fields[3] AS DOUBLE) AS rain,
    try_cast(fields[4] AS DOUBLE) AS snowfall,
    try_cast(fields[5] AS DOUBLE) AS sunshine_duration,
    try_cast(fields[6] AS DOUBLE) AS soil_temperature_0_to_7cm,
    try_cast(fields[7] AS DOUBLE) AS weather_code,
    try_cast(fields[8] AS DOUBLE) AS relative_humidity_2m,
    try_cast(fields[9] AS DOUBLE) AS precipitation
FROM split
WHERE date IS NOT NULL
