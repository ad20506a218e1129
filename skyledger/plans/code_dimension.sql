-- One description per listed code.
SELECT code, min(description) AS description FROM weather_codes_lookup WHERE code IS NOT NULL GROUP BY code
