-- Each lost hour's temperature at the best neighbour that has it, plus their mean difference, and the gaps that remain.
WITH observed AS (
    SELECT location_id, date, date::DATE AS day, temperature FROM {readings} WHERE date = date_trunc('hour', date)
), trusted AS (
    SELECT * FROM observed ANTI JOIN {suspect_temperatures} USING (location_id, date)
), wanted AS (
    SELECT location_id, unnest(range(min(day), max(day) + 1, INTERVAL 1 HOUR)) AS date FROM observed GROUP BY location_id
), lost AS (
    SELECT * FROM wanted ANTI JOIN observed USING (location_id, date)
), differences AS (
    SELECT own.location_id, neighbour_id, own.day, sum(own.temperature - other.temperature) AS total, count(*) AS shared
    FROM trusted AS own
    JOIN {nearest_locations} USING (location_id)
    JOIN trusted AS other ON other.location_id = neighbour_id AND other.date = own.date
    GROUP BY ALL
), lent AS (
    SELECT lost.*, neighbour_id, distance_km, temperature AS lent
    FROM lost
    JOIN {nearest_locations} USING (location_id)
    JOIN trusted ON trusted.location_id = neighbour_id AND trusted.date = lost.date
), offers AS (
    SELECT lent.*, basis, reach, sum(total) / sum(shared) AS "offset"
    FROM lent
    JOIN differences USING (location_id, neighbour_id)
    JOIN (VALUES ('same_day', 0), ('adjacent_days', 3), ('whole_record', 1e9)) AS bases (basis, reach)
        ON abs(day - date::DATE) <= reach
    GROUP BY ALL
    HAVING sum(shared) >= 6
), filled AS (
    SELECT location_id, date, 1::BIGINT AS hours, basis, lent + "offset" AS temperature, neighbour_id, distance_km, "offset"
    FROM offers
    WHERE round(temperature, 6) BETWEEN -50 AND 50
    QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY reach, distance_km, neighbour_id) = 1
), unfilled AS (
    SELECT *, date - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY date)) AS run
    FROM lost ANTI JOIN filled USING (location_id, date)
)
SELECT * FROM filled
UNION ALL BY NAME
SELECT location_id, min(date) AS date, count(*) AS hours, 'unfilled' AS basis FROM unfilled GROUP BY location_id, run
