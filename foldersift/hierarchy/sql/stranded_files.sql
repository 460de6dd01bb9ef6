-- uses: files, paths, parents
SELECT files.id, files.name, owner,
    CASE
        WHEN files.id NOT IN (SELECT file_id FROM parents) THEN 'parentless'
        WHEN count(top.id) = 0 THEN 'no_path'
        WHEN bool_or(top.is_placeholder) THEN 'under_missing'
        ELSE 'under_parentless'
    END AS reason,
    min(top.id) AS top_id
FROM files
LEFT JOIN paths ON paths.id = files.id
LEFT JOIN nodes AS top ON top.id = ids[1]
GROUP BY files.id, files.name, owner
HAVING count(*) FILTER (top.is_placeholder AND (top.name = 'root' OR top.id = drive_id)) = 0
