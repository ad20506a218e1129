-- The daily answers that can't be loaded.
SELECT
    response_id,
    location_id,
    search_day,
    coalesce(refusal, fault) AS reason,
    if(length(content) > 200, left(content, 200) || '...', content) AS preview
FROM {checked_bodies_of(opened_envelopes)}
WHERE reason IS NOT NULL
