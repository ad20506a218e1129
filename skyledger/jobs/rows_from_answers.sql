-- The raw rows of a backfill and all daily loads; only the latter have a response_id.
SELECT * FROM {backfill_rows} UNION ALL BY NAME SELECT * FROM {daily_rows}
