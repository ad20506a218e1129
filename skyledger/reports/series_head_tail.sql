-- Each location's five earliest and five latest readings.
SELECT
    location_id,
    side,
    row_number() OVER (PARTITION BY location_id, side ORDER BY sign * epoch_us(date))::INTEGER AS place,
    date,
    temperature,
    precipitation
FROM (SELECT *, unnest(['head', 'tail']) AS side, unnest([1, -1]) AS sign FROM {readings})
QUALIFY place <= 5
