-- The direct answers with their optional variables, and the reason, if any, not to look at their body.
SELECT
    *,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status' END AS refusal,
    ['cloudcover', 'wind_speed_10m', 'wind_direction_10m', 'pressure_msl'] AS optional
FROM direct_responses
