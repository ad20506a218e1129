-- The runs of incomplete days in each location's record.
WITH present AS (
    SELECT location_id, date::DATE AS day, count(DISTINCT hour(date)) AS hours FROM {readings} GROUP BY ALL
), expected AS (
    SELECT location_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM present
    GROUP BY location_id
), incomplete AS (
    SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INTEGER AS run
    FROM expected LEFT JOIN present USING (location_id, day)
    WHERE hours IS DISTINCT FROM 24
)
SELECT
    location_id,
    min(day) AS start_date,
    max(day) AS end_date,
    count(*) AS days,
    sum(24 - coalesce(hours, 0))::BIGINT AS missing_hours
FROM incomplete
GROUP BY location_id, run
