-- The extract files whose lines equal those of a file with a lesser id and the same location.
WITH files AS (
    SELECT file_id, location_id, count(*) AS lines, list((line_no, line) ORDER BY line_no) AS content
    FROM extract_lines
    GROUP BY ALL
)
SELECT file_id, location_id, lines, min(file_id) OVER (PARTITION BY location_id, content) AS original_id
FROM files
QUALIFY original_id < file_id
