-- The widely shared files.
SELECT file_id AS id, min(perm_type) AS audience
FROM stored_permissions
WHERE perm_type IN ('anyone', 'domain')
GROUP BY file_id
