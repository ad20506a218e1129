-- The readings more than five degrees off their area's median.
SELECT
    location_id,
    date,
    area,
    temperature,
    median(temperature) OVER area_hour AS area_median,
    temperature - area_median AS deviation,
    count(*) OVER area_hour AS peers
FROM {readings} JOIN locations USING (location_id)
WHERE area IS NOT NULL
WINDOW area_hour AS (PARTITION BY area, date)
QUALIFY peers >= 3 AND round(abs(deviation), 6) > 5
