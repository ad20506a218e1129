-- The length of each location's months and the number of values of each measure in them.
SELECT
    location_id,
    date_trunc('month', date)::TIMESTAMP AS date_month,
    (24 * day(last_day(date)))::INTEGER AS calendar_hours,
    count(temperature) AS valid_temperature,
    count(rain) AS valid_rain,
    count(snowfall) AS valid_snowfall,
    count(weather_code) AS valid_weather_code,
    count(humidity) AS valid_humidity,
    count(precipitation) AS valid_precipitation,
    count(*) / calendar_hours AS coverage
FROM {readings}
GROUP BY location_id, date_month, calendar_hours
