-- The readings, and the full hours in their gaps of up to seven hours.
WITH pairs AS (
    SELECT
        *,
        lead(date) OVER in_order AS next_date,
        lead(temperature) OVER in_order AS next_temperature,
        lead(humidity) OVER in_order AS next_humidity
    FROM {readings}
    WINDOW in_order AS (PARTITION BY location_id ORDER BY date)
), gaps AS (
    SELECT *, unnest(range(date_trunc('hour', date) + INTERVAL 1 HOUR, next_date, INTERVAL 1 HOUR)) AS missing
    FROM pairs
    WHERE next_date <= date + INTERVAL 7 HOUR
)
SELECT location_id, date, temperature, humidity, false AS filled FROM pairs
UNION ALL
SELECT
    location_id,
    missing,
    temperature + (next_temperature - temperature) * epoch(missing - date) / epoch(next_date - date),
    humidity + (next_humidity - humidity) * epoch(missing - date) / epoch(next_date - date),
    true
FROM gaps
