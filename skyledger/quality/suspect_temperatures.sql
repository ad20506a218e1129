-- Temperature spikes and stuck values.
WITH steps AS (
    SELECT
        location_id,
        date,
        temperature,
        if(lag(date) OVER in_order = date - INTERVAL 1 HOUR, temperature - lag(temperature) OVER in_order, NULL) AS rise,
        if(lead(date) OVER in_order = date + INTERVAL 1 HOUR, temperature - lead(temperature) OVER in_order, NULL) AS fall
    FROM {readings}
    WINDOW in_order AS (PARTITION BY location_id ORDER BY date)
), runs AS (
    SELECT *, count(*) FILTER (rise IS DISTINCT FROM 0) OVER (PARTITION BY location_id ORDER BY date) AS run FROM steps
)
SELECT location_id, date, temperature, 'stuck' AS flag, count(*) OVER (PARTITION BY location_id, run) AS run_hours
FROM runs
QUALIFY run_hours >= 6
UNION ALL
SELECT location_id, date, temperature, 'spike', 1
FROM steps
WHERE (round(rise, 6) > 6 AND round(fall, 6) > 6) OR (round(rise, 6) < -6 AND round(fall, 6) < -6)
