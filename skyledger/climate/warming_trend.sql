-- The median slope between the same calendar month of different years.
WITH months AS (
    SELECT location_id, year(date) AS year, month(date) AS month, avg(temperature) AS mean
    FROM {readings}
    GROUP BY ALL
    HAVING count(*) >= 48
), slopes AS (
    SELECT location_id, (later.mean - earlier.mean) / (later.year - earlier.year) AS slope
    FROM months AS earlier JOIN months AS later USING (location_id, month)
    WHERE earlier.year < later.year
)
SELECT
    location_id,
    count(*) AS pairs,
    10 * median(slope) AS degrees_per_decade,
    count(*) FILTER (slope > 1e-9) AS rising,
    count(*) FILTER (slope < -1e-9) AS falling
FROM slopes
GROUP BY ALL
HAVING count(*) >= 6
