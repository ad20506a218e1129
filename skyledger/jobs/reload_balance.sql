-- Row counts per location around the reload of all sound hourly ranges.
WITH fates AS (
    SELECT
        location_id,
        temperature_2m,
        if(EXISTS (
            SELECT 1 FROM {checked_series} AS series
            WHERE series.location_id = stored.location_id AND verdict = 'ok' AND step_s = 3600
                AND epoch_us(date) >= start_s::HUGEINT * 1000000 AND epoch_us(date) < end_s::HUGEINT * 1000000
        ), 'deleted', 'kept') AS fate
    FROM {raw_rows} AS stored
    UNION ALL
    SELECT location_id, temperature_2m, 'inserted' FROM {series_rows} WHERE step_s = 3600
)
SELECT
    location_id,
    count(*) FILTER (fate <> 'inserted') AS rows_before,
    count(*) FILTER (fate = 'deleted') AS rows_deleted,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate <> 'deleted') AS rows_after,
    avg(temperature_2m) FILTER (fate <> 'deleted' AND temperature_2m BETWEEN -50 AND 50) AS avg_temperature
FROM fates
GROUP BY ALL
