-- Frost, heating and snow figures per winter.
SELECT
    location_id,
    (year(day) + if(month(day) >= 7, 1, 0))::INTEGER AS winter_year,
    count(*) AS days,
    count(*) FILTER (lowest < 0) AS frost_days,
    count(*) FILTER (highest < 0) AS ice_days,
    count(*) FILTER (lowest < 0 AND highest > 0) AS freeze_thaw_days,
    sum(greatest(17 - mean, 0)) AS heating_degree_days,
    count(*) FILTER (snowed) AS snow_days,
    min(day) FILTER (snowed) AS first_snow_day,
    max(day) FILTER (snowed) AS last_snow_day
FROM {full_days}
GROUP BY ALL
