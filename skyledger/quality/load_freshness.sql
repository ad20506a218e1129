-- Freshness and delays per listed location on 2025-04-08.
WITH arrivals AS (
    SELECT location_id, date, max(ingested_at) AS latest, (epoch_us(min(ingested_at)) - epoch_us(date)) / 3600e6 AS delay
    FROM {raw_rows}
    WHERE date IS NOT NULL
    GROUP BY location_id, date
)
SELECT
    location_id,
    CASE WHEN max(date) IS NULL THEN 'never' WHEN max(date) >= TIMESTAMP '2025-04-06' THEN 'fresh' ELSE 'stale' END AS status,
    max(date) AS last_date,
    max(latest) AS last_ingested_at,
    count(date) AS hours,
    count(*) FILTER (delay > 72) AS late_hours,
    median(delay) AS median_delay
FROM locations LEFT JOIN arrivals USING (location_id)
GROUP BY location_id
