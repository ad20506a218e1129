-- Extremes and means for each requested date range.
SELECT
    request_id,
    requests.location_id,
    count(date) AS hours,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity,
    avg(rain) AS avg_rain,
    avg(snowfall) AS avg_snowfall
FROM report_requests AS requests LEFT JOIN {readings} AS hourly
    ON hourly.location_id = requests.location_id
    AND date::DATE BETWEEN coalesce(start_date, DATE '-infinity') AND coalesce(end_date, DATE 'infinity')
GROUP BY ALL
