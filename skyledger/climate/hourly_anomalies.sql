-- The readings more than three standard deviations from their baseline.
WITH baselines AS (
    SELECT
        location_id,
        month(date) AS month,
        hour(date) AS hour,
        avg(temperature) AS baseline_mean,
        stddev_samp(temperature) AS baseline_stddev
    FROM {readings}
    GROUP BY ALL
    HAVING count(*) >= 15 AND count(DISTINCT temperature) > 1
)
SELECT location_id, date, temperature, baseline_mean, baseline_stddev, (temperature - baseline_mean) / baseline_stddev AS z_score
FROM (SELECT *, month(date) AS month, hour(date) AS hour FROM {readings}) JOIN baselines USING (location_id, month, hour)
WHERE round(abs(z_score), 6) > 3
