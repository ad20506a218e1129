-- The raw rows that the first build of an incremental table sees.
SELECT * FROM {raw_rows} WHERE ingested_at < TIMESTAMP '2025-04-01'
