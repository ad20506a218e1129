-- The fact table, with cloud, wind and pressure, once the direct answers have been fed in.
SELECT *
FROM {facts_of(readings_of(raw_after_direct_feed))}
LEFT JOIN {latest_extras_of(extras_after_direct_feed)} USING (location_id, date)
