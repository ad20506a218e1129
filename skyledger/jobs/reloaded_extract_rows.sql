-- The extract table after loading both the export and the landed files.
SELECT 'export' AS origin, * FROM {exported_extract_rows}
UNION ALL
SELECT 'landed', * EXCLUDE (file_id) FROM {loaded_extract_rows}
