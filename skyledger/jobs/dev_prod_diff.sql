-- The months that tighter temperature bounds remove or change.
WITH sides AS (
    SELECT 'prod' AS side, * FROM {readings}
    UNION ALL
    SELECT 'dev', * FROM {readings_of(rows_within_tighter_bounds)}
), months AS (
    SELECT
        location_id,
        date_trunc('month', date)::TIMESTAMP AS date_month,
        if(bool_or(side = 'dev'), 'changed', 'removed') AS status,
        count(*) FILTER (side = 'prod') AS prod_hours,
        nullif(count(*) FILTER (side = 'dev'), 0) AS dev_hours,
        avg(temperature) FILTER (side = 'prod') AS prod_avg_temperature,
        avg(temperature) FILTER (side = 'dev') AS dev_avg_temperature
    FROM sides
    GROUP BY ALL
)
SELECT * FROM months
WHERE prod_hours IS DISTINCT FROM dev_hours OR abs(prod_avg_temperature - dev_avg_temperature) > 0.000001
