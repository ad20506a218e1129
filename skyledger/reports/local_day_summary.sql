-- The readings by each location's own calendar days.
WITH days AS (
    SELECT
        location_id,
        timezone AS zone,
        timezone(zone, timezone('UTC', date))::DATE AS local_day,
        count(*) AS hours,
        min(temperature) AS min_temperature,
        max(temperature) AS max_temperature,
        avg(temperature) AS avg_temperature,
        sum(precipitation) AS total_precipitation
    FROM {readings} JOIN locations USING (location_id)
    GROUP BY ALL
)
SELECT
    location_id,
    local_day,
    hours,
    (epoch(timezone(zone, (local_day + 1)::TIMESTAMP)) - epoch(timezone(zone, local_day::TIMESTAMP))) / 3600 AS day_hours,
    min_temperature,
    max_temperature,
    avg_temperature,
    total_precipitation
FROM days
