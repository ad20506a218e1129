-- The hours with both snow and wind.
SELECT location_id, timezone('UTC', date) AS date, max(snowfall) AS max_snowfall, max(wind_speed_10m) AS max_wind_speed
FROM weather_data JOIN weather_extras USING (location_id, date)
WHERE snowfall >= 0.1 AND NOT isnan(snowfall) AND wind_speed_10m >= 15 AND NOT isnan(wind_speed_10m)
GROUP BY ALL
