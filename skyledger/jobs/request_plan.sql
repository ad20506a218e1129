-- The days from 2025-04-01 to 2025-04-07, and the earlier ones asked for, without a good answer, and what to send.
WITH wanted AS (
    SELECT location_id, DATE '2025-04-01' + unnest(range(7))::INTEGER AS search_day FROM locations
), attempts AS (
    SELECT location_id, search_day, count(*) AS answers, bool_or(refusal IS NULL AND fault IS NULL) AS answered
    FROM {checked_bodies_of(opened_envelopes)}
    WHERE search_day <= DATE '2025-04-07'
    GROUP BY ALL
)
SELECT
    location_id,
    search_day,
    timezone,
    coalesce(answers, 0) AS failed_attempts,
    'latitude=' || latitude::DECIMAL(9, 6) || '&longitude=' || longitude::DECIMAL(9, 6)
        || '&start_date=' || search_day || '&end_date=' || search_day
        || '&hourly=temperature_2m,rain,snowfall,weather_code,soil_temperature_0_to_7cm,relative_humidity_2m,precipitation'
        || '&timezone=' || url_encode(timezone) AS query
FROM wanted FULL JOIN attempts USING (location_id, search_day) LEFT JOIN locations USING (location_id)
WHERE answered IS NOT TRUE
