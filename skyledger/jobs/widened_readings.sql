-- The staged readings with the cloud, wind and pressure of their hour.
SELECT * FROM {staged_readings} LEFT JOIN {latest_extras} USING (location_id, date)
