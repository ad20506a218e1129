-- Figures over the trailing day and week.
SELECT
    location_id,
    date,
    count(*) OVER last_day AS hours_24h,
    avg(temperature) OVER last_day AS avg_temperature_24h,
    max(temperature) OVER last_day - min(temperature) OVER last_day AS temperature_range_24h,
    avg(temperature) OVER last_week AS avg_temperature_7d,
    sum(precipitation) OVER last_week AS precipitation_7d
FROM {readings}
WINDOW
    last_day AS (PARTITION BY location_id ORDER BY date RANGE INTERVAL '23:59:59.999999' PRECEDING),
    last_week AS (PARTITION BY location_id ORDER BY date RANGE INTERVAL '167:59:59.999999' PRECEDING)
