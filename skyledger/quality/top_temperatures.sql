-- The ten highest and the ten lowest raw temperatures.
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY sign * temperature_2m, location_id, date NULLS LAST)::INTEGER AS place,
    location_id,
    date,
    temperature_2m
FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS sign FROM {raw_rows})
WHERE temperature_2m IS NOT NULL
QUALIFY place <= 10
