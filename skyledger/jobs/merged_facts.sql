-- The fact table after a merge, compared with its first build.
SELECT
    merged.*,
    CASE
        WHEN built.date IS NULL THEN 'inserted'
        WHEN [merged.temperature, merged.rain, merged.snowfall, merged.weather_code, merged.humidity, merged.precipitation]
            IS DISTINCT FROM
            [built.temperature, built.rain, built.snowfall, built.weather_code, built.humidity, built.precipitation]
            THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM {hourly_facts} AS merged LEFT JOIN {readings_of(first_build_rows)} AS built USING (location_id, date)
