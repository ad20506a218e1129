-- Three variables for northern Europe in 2023 and 2024, one value per row.
SELECT * FROM (
    SELECT
        location_id,
        latitude,
        longitude,
        date,
        unnest(['temperature_2m', 'soil_temperature_0_to_7cm', 'precipitation']) AS variable_name,
        unnest([temperature, soil_temperature, precipitation]) AS reading_value
    FROM {readings} JOIN locations USING (location_id)
    WHERE latitude BETWEEN 50 AND 66 AND longitude BETWEEN 0 AND 40 AND year(date) IN (2023, 2024)
)
WHERE reading_value IS NOT NULL
