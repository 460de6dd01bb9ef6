-- uses: parents
SELECT *
FROM (
    SELECT 'user_files' AS table_name, id AS file_id, user_email AS sub_key FROM stored_user_files
    UNION ALL SELECT 'permissions', file_id, id FROM stored_permissions
    UNION ALL SELECT 'parents', file_id, parent_id FROM parents
)
WHERE file_id NOT IN (SELECT id FROM stored_files)
