-- The codes in use that the code list lacks.
SELECT
    weather_code,
    count(*) AS hours,
    count(DISTINCT location_id) AS location_count,
    min(date) AS first_date,
    max(date) AS last_date
FROM {readings} ANTI JOIN weather_codes_lookup ON weather_code = code
WHERE weather_code IS NOT NULL
GROUP BY ALL
