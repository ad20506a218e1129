-- Unbroken hourly runs of one condition other than dry.
WITH steps AS (
    SELECT *, lag(date) OVER in_order = date - INTERVAL 1 HOUR AND lag(condition) OVER in_order = condition AS continues
    FROM {hourly_conditions}
    WINDOW in_order AS (PARTITION BY location_id ORDER BY date)
), runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY location_id ORDER BY date) AS run FROM steps
)
SELECT
    location_id,
    min(date) AS first_hour,
    max(date) AS last_hour,
    condition,
    count(*) AS hours,
    sum(precipitation) AS total_precipitation,
    lag(max(date)) OVER (PARTITION BY location_id, condition ORDER BY run) AS previous_end
FROM runs
WHERE condition <> 'dry'
GROUP BY location_id, run, condition
