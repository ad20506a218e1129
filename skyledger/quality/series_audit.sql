-- Each range answer's verdict and the distance of its grid point, by the haversine formula.
SELECT
    series_id,
    location_id,
    verdict,
    points,
    CASE WHEN NOT isnan(series.latitude + series.longitude) THEN 2 * 6371 * asin(sqrt(
        sin(radians(series.latitude - asked.latitude) / 2) ^ 2
        + cos(radians(series.latitude)) * cos(radians(asked.latitude))
        * sin(radians(series.longitude - asked.longitude) / 2) ^ 2
    )) END AS grid_offset_km
FROM {checked_series} AS series LEFT JOIN locations AS asked USING (location_id)
