-- The readings with the condition that their code stands for.
SELECT
    *,
    CASE
        WHEN weather_code <> floor(weather_code) THEN NULL
        WHEN weather_code BETWEEN 0 AND 39 THEN 'dry'
        WHEN weather_code BETWEEN 40 AND 49 THEN 'fog'
        WHEN weather_code BETWEEN 70 AND 79 THEN 'snow'
        WHEN weather_code BETWEEN 50 AND 89 THEN 'rain'
        WHEN weather_code BETWEEN 90 AND 99 THEN 'storm'
    END AS condition
FROM {readings}
