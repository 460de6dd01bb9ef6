-- uses: parents
-- The fewest edges, one or more, that lead down from each id to each id below it.
WITH RECURSIVE walk(above, below, distance) USING KEY (above, below) AS (
    SELECT parent_id, file_id, 1::BIGINT FROM parents
    UNION ALL
    SELECT DISTINCT walk.above, file_id, walk.distance + 1
    FROM walk
    JOIN parents ON parent_id = walk.below
    ANTI JOIN recurring.walk AS known ON known.above = walk.above AND known.below = file_id
)
SELECT * FROM walk
