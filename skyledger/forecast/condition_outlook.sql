-- Each location's Markov chain of conditions after 1, 6 and 24 steps.
WITH RECURSIVE transitions AS (
    SELECT earlier.location_id, earlier.condition AS origin, later.condition AS goal, count(*) AS seen
    FROM {hourly_conditions} AS earlier JOIN {hourly_conditions} AS later
        ON later.location_id = earlier.location_id AND later.date = earlier.date + INTERVAL 1 HOUR
    WHERE earlier.condition IS NOT NULL AND later.condition IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT DISTINCT location_id, unnest([origin, goal]) AS state FROM transitions
), steps AS MATERIALIZED (
    SELECT
        location_id,
        origin,
        goal,
        coalesce(coalesce(seen, 0) / sum(seen) OVER (PARTITION BY location_id, origin), (origin = goal)::DOUBLE) AS chance
    FROM (SELECT location_id, state AS origin FROM states)
    JOIN (SELECT location_id, state AS goal FROM states) USING (location_id)
    LEFT JOIN transitions USING (location_id, origin, goal)
), walks (location_id, hours_ahead, from_condition, to_condition, probability) AS (
    SELECT location_id, 1, origin, goal, chance FROM steps
    UNION ALL
    SELECT walks.location_id, hours_ahead + 1, from_condition, goal, sum(probability * chance)
    FROM walks JOIN steps ON steps.location_id = walks.location_id AND origin = to_condition
    WHERE hours_ahead < 24
    GROUP BY ALL
)
SELECT * FROM walks WHERE hours_ahead IN (1, 6, 24)
