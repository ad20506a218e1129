-- The staging view.
SELECT * EXCLUDE (soil_temperature, ingested_at) FROM {readings}
