-- The loads shifted by their location's winter or summer offset, their repeats, and the hours that they cover once
-- repaired. It leaves out loads that only the repair of others reveals, which the hand-made tests cover.
WITH offsets AS (
    SELECT
        location_id,
        ingested_at,
        timezone AS zone,
        shift_hours,
        make_timestamptz(year(ingested_at), unnest([1, 7]), 1, 0, 0, 0, 'UTC') AS instant
    FROM {clock_shifted_loads} JOIN locations USING (location_id)
), confirmed AS (
    SELECT DISTINCT * EXCLUDE (instant)
    FROM offsets
    WHERE timezone(zone, instant) = timezone('UTC', instant) + to_hours(shift_hours)
), points AS (
    SELECT DISTINCT location_id, ingested_at, date, temperature_2m
    FROM {raw_rows}
    WHERE date IS NOT NULL AND temperature_2m BETWEEN -50 AND 50
), faulty_points AS (
    SELECT *, timezone('UTC', timezone(zone, date)) AS true_date
    FROM points JOIN confirmed USING (location_id, ingested_at)
), repeats AS (
    SELECT
        location_id,
        ingested_at,
        (
            SELECT min({'at': f.ingested_at, 'zone': zone, 'shift': shift_hours}) FROM faulty_points AS f
            WHERE (f.location_id, f.date, f.temperature_2m) = (p.location_id, p.date, p.temperature_2m)
                AND f.ingested_at < p.ingested_at
        ) AS model,
        (location_id, date, temperature_2m) IN (SELECT (location_id, true_date, temperature_2m) FROM faulty_points) AS is_true
    FROM points AS p ANTI JOIN confirmed USING (location_id, ingested_at)
), faulty AS (
    SELECT * FROM confirmed
    UNION ALL
    SELECT location_id, ingested_at, min(model).zone, min(model).shift
    FROM repeats
    GROUP BY location_id, ingested_at
    HAVING count(model) >= 12 AND 2 * count(model) > count(*) AND count(model) > count(*) FILTER (is_true)
)
SELECT
    location_id,
    ingested_at,
    zone AS timezone,
    shift_hours,
    count(date) AS moved_rows,
    min(timezone('UTC', timezone(zone, date))) AS first_date,
    max(timezone('UTC', timezone(zone, date))) AS last_date
FROM faulty JOIN {raw_rows} USING (location_id, ingested_at)
GROUP BY ALL
