-- The readings in periods of six hours.
SELECT
    location_id,
    time_bucket(INTERVAL 6 HOUR, date) AS period_start,
    count(*) AS hours,
    avg(temperature) AS avg_temperature,
    avg(humidity) AS avg_humidity,
    sum(rain) AS total_rain,
    sum(snowfall) AS total_snowfall,
    sum(precipitation) AS total_precipitation,
    max(weather_code) AS max_weather_code
FROM {readings}
GROUP BY ALL
