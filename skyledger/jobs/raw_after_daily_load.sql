-- The raw table after the daily run of 2025-04-09.
SELECT * FROM {raw_rows}
UNION ALL BY NAME
SELECT * FROM {daily_rows}
WHERE response_id IN (SELECT response_id FROM api_responses WHERE search_day = DATE '2025-04-07')
