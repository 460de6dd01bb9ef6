-- uses: parents
WITH RECURSIVE broad AS (
    SELECT file_id, id AS grant_id, perm_type, role
    FROM stored_permissions
    WHERE perm_type IN ('anyone', 'domain')
),
reach AS (
    SELECT *, file_id AS reached
    FROM broad
    WHERE NOT EXISTS (
        SELECT 1
        FROM parents AS edge JOIN broad AS above ON above.file_id = edge.parent_id
        WHERE edge.file_id = broad.file_id AND above.grant_id = broad.grant_id
    )
    UNION
    SELECT reach.* REPLACE (edge.file_id AS reached)
    FROM reach
    JOIN parents AS edge ON edge.parent_id = reach.reached
    JOIN broad ON broad.file_id = edge.file_id AND broad.grant_id = reach.grant_id
)
SELECT file_id, grant_id, perm_type, role, count(*) AS reach_count FROM reach GROUP BY ALL
