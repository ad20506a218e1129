-- The UTC days with at least 20 readings.
SELECT
    location_id,
    date::DATE AS day,
    min(temperature) AS lowest,
    max(temperature) AS highest,
    avg(temperature) AS mean,
    count(precipitation) >= 20 AND round(sum(precipitation), 6) < 1 AS is_dry,
    bool_or(snowfall > 0) AS snowed
FROM {readings}
GROUP BY ALL
HAVING count(*) >= 20
