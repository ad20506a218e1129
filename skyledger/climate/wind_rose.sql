-- Hours and speeds per location and wind sector.
SELECT
    location_id,
    if(
        wind_speed_10m < 2,
        'calm',
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((wind_direction_10m + 22.5) / 45)::INTEGER + 1]
    ) AS sector,
    count(*) AS hours,
    count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share,
    avg(wind_speed_10m) AS avg_speed,
    max(wind_speed_10m) AS max_speed
FROM {latest_extras}
WHERE wind_speed_10m >= 0 AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY location_id, sector
