-- uses: parents
WITH RECURSIVE seen AS (SELECT DISTINCT lower(user_email) AS viewer, id FROM stored_user_files),
edges AS (
    SELECT child.viewer, file_id, parent_id
    FROM parents
    JOIN seen AS child ON child.id = file_id
    JOIN seen AS parent ON parent.id = parent_id AND parent.viewer = child.viewer
),
walk AS (
    SELECT viewer, id, [id] AS ids
    FROM seen ANTI JOIN edges ON edges.viewer = seen.viewer AND file_id = id
    UNION ALL
    SELECT walk.viewer, file_id, list_append(ids, file_id)
    FROM walk JOIN edges ON edges.viewer = walk.viewer AND parent_id = id
    WHERE NOT list_contains(ids, file_id)
)
SELECT viewer AS user_email, id,
    first(ids[1] ORDER BY len(ids), ids[1]) AS entry_id,
    min(len(ids)) - 1 AS depth,
    count(DISTINCT ids[1]) AS entry_count
FROM seen LEFT JOIN walk USING (viewer, id)
GROUP BY viewer, id
