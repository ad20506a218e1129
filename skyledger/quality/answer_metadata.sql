-- What each JSON answer states about its place and zone, and the verdict on it.
WITH bodies AS (
    SELECT 'daily' AS source, response_id, location_id, timezone AS zone,
        if(json_type(envelope, '$.body') = 'VARCHAR', body, NULL) AS body
    FROM {opened_envelopes}
    UNION ALL
    SELECT 'direct', response_id, location_id, timezone, body FROM direct_responses
), stated AS (
    SELECT
        *,
        try_cast(body AS JSON) AS document,
        try_cast((document -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((document -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
        try_cast((document -> 'elevation')::VARCHAR AS DOUBLE) AS elevation,
        try_cast((document -> 'utc_offset_seconds')::VARCHAR AS DOUBLE) AS utc_offset_seconds,
        if(json_type(document, '$.timezone') = 'VARCHAR', document ->> 'timezone', NULL) AS stated_zone,
        json_extract_string(document, '$.hourly.time[0]') AS first_time,
        if(length(first_time) = 16, try_strptime(first_time, '%Y-%m-%dT%H:%M'), NULL) AS clock,
        timezone(zone, clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_previous_offset,
        if(timezone(zone, by_previous_offset) = clock, by_previous_offset, timezone(zone, clock)) AS instant
    FROM bodies
)
SELECT
    source,
    response_id,
    location_id,
    stated.latitude,
    stated.longitude,
    stated.elevation,
    utc_offset_seconds,
    stated_zone AS timezone,
    2 * 6371 * asin(sqrt(
        sin(radians(stated.latitude - asked.latitude) / 2) ^ 2
        + cos(radians(stated.latitude)) * cos(radians(asked.latitude))
        * sin(radians(stated.longitude - asked.longitude) / 2) ^ 2
    )) AS grid_offset_km,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'no_document'
        WHEN stated.latitude + stated.longitude + utc_offset_seconds IS NULL OR stated_zone IS NULL THEN 'no_metadata'
        WHEN asked.latitude IS NULL THEN 'unlisted_location'
        WHEN grid_offset_km > 25 THEN 'wrong_place'
        WHEN stated_zone <> zone THEN 'wrong_zone'
        WHEN utc_offset_seconds <> epoch(clock) - epoch(instant) THEN 'wrong_offset'
        ELSE 'ok'
    END AS verdict
FROM stated LEFT JOIN locations AS asked USING (location_id)
