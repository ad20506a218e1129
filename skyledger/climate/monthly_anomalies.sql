-- Each month's mean temperature against its calendar month's normal.
WITH months AS (
    SELECT location_id, date_trunc('month', date)::TIMESTAMP AS date_month, count(*) AS hours, avg(temperature) AS avg_temperature
    FROM {readings}
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER same_month AS years,
    if(years >= 3, avg(avg_temperature) OVER same_month, NULL) AS normal_temperature,
    avg_temperature - normal_temperature AS anomaly
FROM months
WINDOW same_month AS (PARTITION BY location_id, month(date_month))
