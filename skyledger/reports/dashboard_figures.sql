-- The dashboard's figures for 2016-01-01 to 2025-03-31.
SELECT
    location_id,
    grain,
    period_start,
    count(*) AS hours,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(rain) AS avg_rain,
    avg(snowfall) AS avg_snowfall,
    avg(humidity) AS avg_humidity
FROM (
    SELECT
        *,
        unnest(['month', 'year', 'range']) AS grain,
        unnest([date_trunc('month', date)::DATE, date_trunc('year', date)::DATE, DATE '2016-01-01']) AS period_start
    FROM {readings}
    WHERE date::DATE BETWEEN DATE '2016-01-01' AND DATE '2025-03-31'
)
GROUP BY ALL
