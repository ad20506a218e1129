-- Runs of at least three hot, cold or dry days.
WITH kinds AS (
    SELECT *, 'heat' AS kind FROM {full_days} WHERE highest >= 25
    UNION ALL
    SELECT *, 'cold' FROM {full_days} WHERE lowest <= -10
    UNION ALL
    SELECT *, 'dry' FROM {full_days} WHERE is_dry
)
SELECT
    location_id,
    kind,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS days,
    min(lowest) AS min_temperature,
    max(highest) AS max_temperature
FROM (SELECT *, day - row_number() OVER (PARTITION BY location_id, kind ORDER BY day)::INTEGER AS run FROM kinds)
GROUP BY location_id, kind, run
HAVING count(*) >= 3
