-- The daily answers with their body, or the reason not to look at it.
SELECT
    *,
    try_cast(content AS JSON) AS envelope,
    json_extract_string(envelope, '$.body') AS body,
    CASE
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_envelope'
        WHEN json_extract(envelope, '$.code')::VARCHAR NOT IN ('null', '200', '200.0') THEN 'bad_status'
        WHEN json_type(envelope, '$.body') NOT IN ('NULL', 'VARCHAR') THEN 'bad_body'
    END AS refusal,
    []::VARCHAR[] AS optional
FROM api_responses
