-- uses: counted_paths, files
WITH below AS (
    SELECT folder_id, file_id, label, path_count
    FROM (SELECT *, unnest(ids) AS folder_id FROM counted_paths)
    WHERE folder_id IN (SELECT drive_id FROM stored_files)
)
SELECT folder_id, 'owners' AS report, email_address AS subject, NULL::VARCHAR AS label,
    count(*) AS amount
FROM (SELECT DISTINCT folder_id, file_id FROM below) JOIN stored_permissions USING (file_id)
WHERE role = 'owner'
GROUP BY folder_id, email_address
UNION ALL
SELECT folder_id, 'folders', id, label, path_count
FROM below JOIN files ON id = file_id
WHERE is_folder
UNION ALL
SELECT folder_id, 'sensitive', file_id, label, NULL
FROM below JOIN stored_permissions USING (file_id) JOIN files ON files.id = file_id
WHERE is_sensitive AND perm_type IN ('anyone', 'domain')
