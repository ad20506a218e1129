-- How the temperatures of the backfill and of the daily loads overlap and differ.
WITH hours AS (
    SELECT
        location_id,
        date,
        last(temperature_2m ORDER BY ingested_at, temperature_2m) FILTER (response_id IS NULL) AS backfill,
        last(temperature_2m ORDER BY ingested_at, temperature_2m) FILTER (response_id IS NOT NULL) AS daily
    FROM {rows_from_answers}
    WHERE temperature_2m IS NOT NULL
    GROUP BY ALL
)
SELECT
    location_id,
    count(backfill + daily) AS shared_hours,
    count(*) - count(daily) AS backfill_only,
    count(*) - count(backfill) AS daily_only,
    count(*) FILTER (backfill <> daily) AS differing_hours,
    max(abs(backfill - daily)) AS max_difference
FROM hours
GROUP BY ALL
