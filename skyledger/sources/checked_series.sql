-- The range answers with the length of their time axis and their verdict.
SELECT
    *,
    CASE WHEN step_s > 0 AND end_s >= start_s THEN ((end_s::HUGEINT - start_s + step_s - 1) // step_s)::BIGINT END AS points,
    CASE
        WHEN points IS NULL THEN 'bad_axis'
        WHEN list_unique(variables) < list_count(variables) OR NOT list_has_all(variables, [
            'temperature_2m', 'rain', 'snowfall', 'weather_code',
            'soil_temperature_0_to_7cm', 'relative_humidity_2m', 'precipitation'
        ]) THEN 'bad_variables'
        WHEN len(series_values) IS DISTINCT FROM len(variables)
            OR len(list_filter(series_values, lambda items: len(items) = points)) < len(variables) THEN 'bad_arrays'
        WHEN points = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict
FROM archive_series
