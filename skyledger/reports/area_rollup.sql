-- The readings by area and year, with subtotals.
WITH placed AS (
    SELECT *, coalesce(area, '(unknown)') AS district, year(date)::INTEGER AS utc_year
    FROM {readings} LEFT JOIN locations USING (location_id)
)
SELECT
    ['area_year', 'area', 'year', 'total'][grouping(district, utc_year) + 1] AS level,
    coalesce(district, '(all)') AS area,
    coalesce(utc_year, 0) AS year,
    count(*) AS hours,
    count(DISTINCT location_id) AS location_count,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature,
    avg(precipitation) AS avg_precipitation
FROM placed
GROUP BY CUBE (district, utc_year)
HAVING count(*) > 0
