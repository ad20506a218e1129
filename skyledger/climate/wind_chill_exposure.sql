-- Wind chill per location and month, from the latest wind that is at most three hours old.
WITH winds AS (
    SELECT location_id, date, date AS measured, wind_speed_10m AS speed FROM {latest_extras} WHERE wind_speed_10m >= 0
), chills AS (
    SELECT
        location_id,
        date,
        if(
            temperature <= 10 AND speed > 4.8,
            13.12 + 0.6215 * temperature + (0.3965 * temperature - 11.37) * pow(speed, 0.16),
            temperature
        ) AS chill
    FROM {readings} ASOF JOIN winds USING (location_id, date)
    WHERE measured >= date - INTERVAL 3 HOUR
)
SELECT
    location_id,
    date_trunc('month', date)::TIMESTAMP AS date_month,
    count(*) AS hours,
    avg(chill) AS avg_chill,
    min(chill) AS min_chill,
    count(*) FILTER (chill <= -20) AS severe_hours
FROM chills
GROUP BY ALL
