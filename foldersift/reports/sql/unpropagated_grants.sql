-- uses: grants, parents
SELECT edge.file_id, parent_id, above.id AS grant_id,
    if(above.role = 'owner', 'writer', above.role) AS expected_role,
    below.role AS child_role,
    if(below.id IS NULL, 'absent', 'weaker') AS finding
FROM parents AS edge
JOIN grants AS above ON above.file_id = parent_id
LEFT JOIN grants AS below ON below.file_id = edge.file_id AND below.id = above.id
WHERE edge.file_id IN (SELECT file_id FROM grants)
    AND coalesce(below.strength, 0) < if(above.role = 'owner', 3, above.strength)
