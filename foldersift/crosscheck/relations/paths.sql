-- uses: nodes, parents
-- Every path, found one level at a time.
WITH RECURSIVE walk AS (
    SELECT id, [id] AS ids, [db_id] AS numbers, [name] AS names
    FROM nodes ANTI JOIN parents ON id = file_id
    UNION ALL
    SELECT child.id, list_append(ids, child.id), list_append(numbers, child.db_id),
        list_append(names, child.name)
    FROM walk
    JOIN parents ON parent_id = walk.id
    JOIN nodes AS child ON child.id = file_id
    WHERE NOT list_contains(ids, child.id)
)
SELECT id, ids, numbers,
    array_to_string(ids, '.') AS id_path,
    array_to_string(numbers, '.') AS path,
    list_aggregate(names, 'string_agg', ' > ') AS label
FROM walk
