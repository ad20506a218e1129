-- The monthly summary after the daily run of 2025-04-09.
SELECT * FROM {months_of(readings_of(raw_after_daily_load))}
