-- Each location's three nearest others within 50 km, which is less than half a degree of latitude.
WITH distances AS (
    SELECT
        here.location_id,
        there.location_id AS neighbour_id,
        round(2 * 6371 * asin(least(1, sqrt(
            sin(radians(here.latitude - there.latitude) / 2) ^ 2
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(here.longitude - there.longitude) / 2) ^ 2
        ))), 3) AS distance_km
    FROM locations AS here JOIN locations AS there
        ON there.latitude BETWEEN here.latitude - 0.5 AND here.latitude + 0.5 AND here.location_id <> there.location_id
)
SELECT
    location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id)::INTEGER AS place,
    neighbour_id,
    distance_km
FROM distances
WHERE distance_km <= 50
QUALIFY place <= 3
