-- uses: paths
WITH RECURSIVE homes AS (
    SELECT id, first(ids[-2] ORDER BY len(ids), ids[-2]) AS home_id FROM paths GROUP BY id
),
legal AS (
    SELECT id, home_id,
        CASE WHEN name IS NULL OR name IN ('', '.', '..') THEN 'untitled'
             ELSE replace(replace(name, '/', '_'), '~', '_') END AS legal_name
    FROM nodes LEFT JOIN homes USING (id)
),
named AS (
    SELECT id, home_id,
        row_number() OVER (PARTITION BY home_id, lower(legal_name) ORDER BY id) AS turn,
        IF(turn = 1, legal_name, legal_name || '~' || turn) AS new_name
    FROM legal
),
tree AS (
    SELECT id, home_id, new_name, new_name AS tree_path, 1::BIGINT AS depth
    FROM named WHERE home_id IS NULL
    UNION ALL
    SELECT child.id, child.home_id, child.new_name, tree_path || '/' || child.new_name, depth + 1
    FROM tree JOIN named AS child ON child.home_id = tree.id
)
SELECT *,
    (SELECT count(*) FROM parents WHERE file_id = id AND parent_id IS DISTINCT FROM home_id)
        AS shortcut_count
FROM tree
