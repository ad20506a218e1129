-- The monthly summary after a refresh, with the months that the later loads touched.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM {raw_rows} AS late
        WHERE late.location_id = months.location_id
            AND date_trunc('month', late.date) = months.date_month
            AND late.temperature_2m BETWEEN -50 AND 50
            AND late.ingested_at >= TIMESTAMP '2025-04-01'
    ) AS refreshed
FROM {monthly_weather} AS months
