-- uses: loaded_files, loaded_edges
-- The paths of the catalog after the pages have been added.
WITH RECURSIVE all_nodes AS (
    SELECT id, name FROM loaded_files
    UNION
    SELECT parent_id, CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END
    FROM loaded_edges ANTI JOIN loaded_files ON parent_id = id
),
walk AS (
    SELECT id, [id] AS ids, [name] AS names FROM all_nodes ANTI JOIN loaded_edges ON id = file_id
    UNION ALL
    SELECT child.id, list_append(ids, child.id), list_append(names, child.name)
    FROM walk
    JOIN loaded_edges ON parent_id = walk.id
    JOIN all_nodes AS child ON child.id = file_id
    WHERE NOT list_contains(ids, child.id)
)
SELECT id, ids, list_aggregate(names, 'string_agg', ' > ') AS label FROM walk
