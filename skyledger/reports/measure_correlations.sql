-- Pearson's coefficient per location and pair of measures.
WITH cells AS (
    SELECT
        location_id,
        date,
        unnest(['precipitation', 'relative_humidity_2m', 'soil_temperature_0_to_7cm', 'temperature_2m']) AS measure,
        unnest([precipitation, humidity, soil_temperature, temperature]) AS value
    FROM {readings}
)
SELECT
    location_id,
    a.measure AS measure_a,
    b.measure AS measure_b,
    count(a.value + b.value) AS pairs,
    CASE
        WHEN pairs >= 3
            AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
            AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM cells AS a JOIN cells AS b USING (location_id, date)
WHERE a.measure < b.measure
GROUP BY location_id, a.measure, b.measure
