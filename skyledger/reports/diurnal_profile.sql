-- Means by local calendar month and hour of day.
SELECT
    location_id,
    month(clock)::INTEGER AS month,
    hour(clock)::INTEGER AS local_hour,
    count(*) AS hours,
    avg(temperature) AS avg_temperature,
    avg(humidity) AS avg_humidity,
    avg((precipitation > 0)::INTEGER) AS wet_share
FROM (SELECT *, timezone(timezone, timezone('UTC', date)) AS clock FROM {readings} JOIN locations USING (location_id))
GROUP BY ALL
