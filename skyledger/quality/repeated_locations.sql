-- The locations that share their spot with one of a lesser id, or their name with such a one within 5 km.
WITH marks AS (
    SELECT
        *,
        latitude::DECIMAL(7, 4) || ',' || longitude::DECIMAL(7, 4) AS spot,
        nullif(lower(trim(location_name, ' ')), '') AS name
    FROM locations
)
SELECT location_id, 'spot' AS shares, spot AS value, min(location_id) OVER (PARTITION BY spot) AS original_id
FROM marks
QUALIFY original_id < location_id
UNION ALL
SELECT own.location_id, 'name', name, min(other.location_id)
FROM marks AS own JOIN marks AS other USING (name)
WHERE other.location_id < own.location_id AND 5 >= 2 * 6371 * asin(least(1, sqrt(
    sin(radians(own.latitude - other.latitude) / 2) ^ 2
    + cos(radians(own.latitude)) * cos(radians(other.latitude)) * sin(radians(own.longitude - other.longitude) / 2) ^ 2
)))
GROUP BY own.location_id, name
