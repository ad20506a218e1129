-- Each location's extreme values and when they first occurred.
SELECT
    location_id,
    measure,
    min(value) AS min_value,
    first(date ORDER BY value, date) AS min_date,
    max(value) AS max_value,
    first(date ORDER BY value DESC, date) AS max_date
FROM {readings} UNPIVOT (value FOR measure IN (temperature, humidity, rain, snowfall))
GROUP BY ALL
