-- uses: descents, parents
WITH members AS (
    SELECT down.above AS id, min(down.below) AS cycle_id, count(*) AS cycle_size
    FROM descents AS down
    JOIN descents AS back ON back.above = down.below AND back.below = down.above
    GROUP BY down.above
)
SELECT *, cycle_id IN (
    SELECT child.cycle_id
    FROM members AS child
    JOIN parents ON file_id = child.id
    LEFT JOIN members AS parent ON parent.id = parent_id
    WHERE parent.cycle_id IS DISTINCT FROM child.cycle_id
) AS has_outside_parent
FROM members
