-- The daily facts with their date, location and code attributes.
WITH days AS (
    SELECT location_id, date::DATE AS day, count(*) AS hours, avg(temperature) AS avg_temperature
    FROM {readings}
    GROUP BY ALL
), code_counts AS (
    SELECT location_id, date::DATE AS day, code, description, count(*) AS uses
    FROM {readings} JOIN {code_dimension} ON weather_code = code
    GROUP BY ALL
), main_codes AS (
    SELECT * FROM code_counts
    QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY uses DESC, code DESC) = 1
)
SELECT
    location_id,
    strftime(day, '%Y%m%d')::INTEGER AS date_key,
    isoyear(day)::INTEGER AS iso_year,
    week(day)::INTEGER AS iso_week,
    isodow(day)::INTEGER AS weekday,
    quarter(day)::INTEGER AS quarter,
    area,
    hours,
    avg_temperature,
    code AS main_code,
    description
FROM days LEFT JOIN main_codes USING (location_id, day) LEFT JOIN locations USING (location_id)
