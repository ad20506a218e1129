-- The days that broke the record of their calendar day.
WITH compared AS (
    SELECT
        today.location_id, today.day, today.lowest, today.highest,
        min(earlier.lowest) AS record_low, max(earlier.highest) AS record_high, count(*) AS earlier_years
    FROM {full_days} AS today JOIN {full_days} AS earlier
        ON earlier.location_id = today.location_id
        AND strftime(earlier.day, '%m-%d') = strftime(today.day, '%m-%d')
        AND earlier.day < today.day
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT location_id, day, 'high' AS kind, highest AS temperature, record_high AS previous_record, earlier_years
FROM compared WHERE highest > record_high
UNION ALL
SELECT location_id, day, 'low', lowest, record_low, earlier_years
FROM compared WHERE lowest < record_low
