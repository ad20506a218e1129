-- The monthly summary of some readings.
SELECT
    location_id,
    date_trunc('month', date)::TIMESTAMP AS date_month,
    sum(rain) AS total_rain,
    sum(snowfall) AS totalsnowfall,
    max(weather_code) AS max_weather_code,
    avg(temperature) AS avg_temperature,
    avg(humidity) AS avg_humidity
FROM input
GROUP BY ALL
