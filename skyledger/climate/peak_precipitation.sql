-- Each year's heaviest precipitation in 1, 6 and 24 hours.
WITH totals AS (
    SELECT
        location_id,
        year(date)::INTEGER AS year,
        span_hours,
        round(sum(precipitation) OVER (
            PARTITION BY location_id, span_hours ORDER BY epoch_us(date) RANGE span_hours * 3600000000 - 1 PRECEDING
        ), 6) AS peak_total,
        date AS peak_end
    FROM (SELECT *, unnest([1, 6, 24]) AS span_hours FROM {readings} WHERE precipitation >= 0)
)
SELECT * FROM totals
QUALIFY row_number() OVER (PARTITION BY location_id, year, span_hours ORDER BY peak_total DESC, peak_end) = 1
