-- Counts and spread of each raw measure.
WITH cells AS (
    SELECT column_name, value, if(isnan(value), NULL, value) AS valid, true AS present
    FROM weather_data
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (location_id, date, ingested_at))))
), measures AS (
    SELECT unnest([
        'temperature_2m', 'rain', 'snowfall', 'weather_code',
        'soil_temperature_0_to_7cm', 'relative_humidity_2m', 'precipitation'
    ]) AS column_name
)
SELECT
    column_name,
    'double' AS data_type,
    count(present) AS total_records,
    count(present) - count(value) AS null_count,
    count(value) - count(valid) AS nan_count,
    count(valid) AS valid_count,
    count(DISTINCT valid) AS distinct_count,
    min(valid) AS min_value,
    max(valid) AS max_value,
    avg(valid) AS mean_value,
    stddev_samp(valid) AS stddev_value
FROM measures LEFT JOIN cells USING (column_name)
GROUP BY column_name
