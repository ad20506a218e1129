-- Rows per year with and without exact repeats.
SELECT
    coalesce(year(date), 0)::INTEGER AS year,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT location_id) AS location_count,
    count(DISTINCT (location_id, ingested_at)) AS loads
FROM (SELECT *, count(*) AS copies FROM {raw_rows} GROUP BY ALL)
GROUP BY ALL
