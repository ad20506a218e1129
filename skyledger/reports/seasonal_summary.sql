-- Each location's seasons, compared with the year before.
WITH seasons AS (
    SELECT
        location_id,
        (year(date) + if(month(date) = 12, 1, 0))::INTEGER AS season_year,
        ['winter', 'spring', 'summer', 'autumn'][month(date) % 12 // 3 + 1] AS season,
        count(*) AS hours,
        avg(temperature) AS avg_temperature,
        quantile_cont(temperature, 0.1) AS p10,
        quantile_cont(temperature, 0.5) AS p50,
        quantile_cont(temperature, 0.9) AS p90,
        sum(precipitation) AS total_precipitation
    FROM {readings}
    GROUP BY ALL
)
SELECT seasons.*, seasons.avg_temperature - earlier.avg_temperature AS temperature_change
FROM seasons LEFT JOIN seasons AS earlier
    ON earlier.location_id = seasons.location_id
    AND earlier.season = seasons.season
    AND earlier.season_year = seasons.season_year - 1
