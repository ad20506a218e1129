-- The code dimension after a load from CSV, where empty text is null.
SELECT code, min(nullif(description, '')) AS description FROM weather_codes_lookup WHERE code IS NOT NULL GROUP BY code
