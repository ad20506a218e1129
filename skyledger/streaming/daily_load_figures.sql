-- Counts of raw rows per day of ingestion.
SELECT
    ingested_at::DATE AS load_day,
    count(*) AS total_records,
    count(temperature_2m) AS valid_temperature,
    count(rain) AS valid_rain,
    count(snowfall) AS valid_snowfall,
    count(*) FILTER (abs(temperature_2m) > 50) AS outliers,
    count(*) FILTER (ingested_at > date + INTERVAL 72 HOUR) AS late_rows,
    max(date) AS newest_date
FROM {raw_rows}
GROUP BY ALL
