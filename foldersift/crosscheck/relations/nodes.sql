-- uses: parents
-- The stored files and a placeholder for each unknown parent.
SELECT id, name, mime_type, db_id, false AS is_placeholder FROM stored_files
UNION ALL
SELECT parent_id,
    CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END,
    NULL,
    (SELECT coalesce(max(db_id), 0) FROM stored_files) + row_number() OVER (ORDER BY parent_id),
    true
FROM (SELECT DISTINCT parent_id FROM parents ANTI JOIN stored_files ON parent_id = id)
