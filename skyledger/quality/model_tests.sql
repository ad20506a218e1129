-- The number of failures of each key, relationship and range test.
WITH counts (test_name, failures) AS (
    SELECT 'raw_date_filled', count(*) FROM weather_data WHERE date IS NULL
    UNION ALL
    SELECT 'raw_hour_unique', count(*)
    FROM (SELECT 1 FROM weather_data WHERE date IS NOT NULL GROUP BY location_id, date HAVING count(*) > 1)
    UNION ALL
    SELECT 'code_unique', count(*) FROM (SELECT 1 FROM weather_codes_lookup GROUP BY code HAVING count(code) > 1)
    UNION ALL
    SELECT 'code_listed', count(weather_code) FROM {readings} ANTI JOIN weather_codes_lookup ON weather_code = code
    UNION ALL
    SELECT 'location_listed', count(*) FROM {readings} ANTI JOIN locations USING (location_id)
    UNION ALL
    SELECT 'humidity_range', count(*) FROM {readings} WHERE humidity < 0 OR humidity > 100
    UNION ALL
    SELECT 'amounts_not_negative', count(*) FROM {readings} WHERE rain < 0 OR snowfall < 0 OR precipitation < 0
    UNION ALL
    SELECT 'rain_within_precipitation', count(*) FROM {readings} WHERE rain > precipitation
)
SELECT *, failures = 0 AS passed FROM counts
