-- The raw table after a backfill.
SELECT * EXCLUDE (sunshine_duration, has_sunshine, series_id, step_s)
FROM {series_rows}
WHERE step_s = 3600 AND date::DATE BETWEEN DATE '2015-01-01' AND DATE '2025-04-06'
