-- Completeness and extremes of the raw table, with and without its outliers.
WITH staged AS (
    SELECT 'before' AS stage, * FROM {raw_rows}
    UNION ALL
    SELECT 'after', * FROM {raw_rows} WHERE (abs(temperature_2m) > 50) IS NOT TRUE
)
SELECT
    stage,
    count(location_id) AS total_records,
    count(temperature_2m) AS valid_temperature,
    count(rain) AS valid_rain,
    count(snowfall) AS valid_snowfall,
    min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature
FROM (VALUES ('before'), ('after')) AS stages (stage) LEFT JOIN staged USING (stage)
GROUP BY stage
