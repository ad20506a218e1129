-- Hours and days of each condition per location and month.
WITH counts AS (
    SELECT
        location_id,
        date_trunc('month', date)::TIMESTAMP AS date_month,
        coalesce(condition, 'unknown') AS condition,
        count(*) AS hours,
        count(DISTINCT date::DATE) AS days
    FROM {hourly_conditions}
    GROUP BY ALL
)
SELECT *, hours / sum(hours) OVER (PARTITION BY location_id, date_month) AS share FROM counts
