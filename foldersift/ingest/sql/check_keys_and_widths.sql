-- uses: offered_cells
SELECT table_name, file_key AS file_id, sub_key, 'repeated_key' AS rule,
    NULL::VARCHAR AS column_name, count(DISTINCT row_no) AS row_count
FROM offered_cells
GROUP BY table_name, file_key, sub_key
HAVING row_count > 1
UNION ALL
SELECT table_name, file_key, sub_key, 'too_wide', column_name, count(*)
FROM offered_cells
WHERE is_too_wide
GROUP BY ALL
UNION ALL
SELECT 'files', NULL, NULL, 'null_key', NULL, count(*)
FROM records
WHERE reason = 'missing_id' AND json_type(record) = 'OBJECT'
HAVING count(*) > 0
