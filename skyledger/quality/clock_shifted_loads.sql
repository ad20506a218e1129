-- The loads that match earlier loads best at an offset of whole hours.
WITH points AS (
    SELECT DISTINCT location_id, ingested_at, date, temperature_2m
    FROM {raw_rows}
    WHERE date IS NOT NULL AND temperature_2m BETWEEN -50 AND 50
), trials AS (
    SELECT *, unnest(range(-12, 13))::INTEGER AS shift_hours FROM points
), matches AS (
    SELECT location_id, ingested_at, shift_hours, count(*) AS matched_points
    FROM trials
    WHERE EXISTS (
        SELECT 1 FROM points AS earlier
        WHERE earlier.location_id = trials.location_id
            AND earlier.temperature_2m = trials.temperature_2m
            AND earlier.date = trials.date - to_hours(trials.shift_hours)
            AND earlier.ingested_at < trials.ingested_at
    )
    GROUP BY ALL
), sizes AS (
    SELECT location_id, ingested_at, count(*) AS points FROM points GROUP BY ALL
)
SELECT * FROM matches JOIN sizes USING (location_id, ingested_at)
QUALIFY row_number() OVER (PARTITION BY location_id, ingested_at ORDER BY matched_points DESC, abs(shift_hours), shift_hours) = 1
    AND shift_hours <> 0 AND matched_points >= 12 AND matched_points > points / 2
