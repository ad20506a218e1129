-- Some readings with their codes' descriptions.
SELECT * EXCLUDE (soil_temperature, ingested_at) FROM input LEFT JOIN {code_dimension} ON weather_code = code
