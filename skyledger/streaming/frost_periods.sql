-- Runs of frost hours that are at most three hours apart.
WITH hours AS (
    SELECT
        location_id,
        date,
        min(temperature_2m) AS coldest,
        lag(date) OVER (PARTITION BY location_id ORDER BY date) >= date - INTERVAL 3 HOUR AS continues
    FROM {raw_rows}
    WHERE date IS NOT NULL AND temperature_2m >= -50 AND temperature_2m < 0
    GROUP BY location_id, date
)
SELECT location_id, min(date) AS first_hour, max(date) AS last_hour, count(*) AS frost_hours, min(coldest) AS min_temperature
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY location_id ORDER BY date) AS run FROM hours)
GROUP BY location_id, run
