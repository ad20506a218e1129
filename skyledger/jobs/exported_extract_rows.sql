-- The rows of the CSV export.
SELECT
    location_id, date, temperature_2m, rain, snowfall, sunshine_duration,
    soil_temperature_0_to_7cm, weather_code, relative_humidity_2m, precipitation
FROM {series_rows}
WHERE has_sunshine AND date::DATE BETWEEN DATE '2010-01-01' AND DATE '2019-12-31'
