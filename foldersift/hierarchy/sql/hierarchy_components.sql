-- uses: nodes, files, parents
WITH RECURSIVE links AS (
    SELECT unnest([file_id, parent_id]) AS one, unnest([parent_id, file_id]) AS other
    FROM parents SEMI JOIN nodes ON file_id = id
),
lowest(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT other, min(lowest.component_id)
    FROM lowest JOIN links ON one = lowest.id JOIN recurring.lowest AS known ON known.id = other
    WHERE lowest.component_id < known.component_id
    GROUP BY other
)
SELECT component_id,
    count(files.id) AS file_count,
    count(*) - count(files.id) AS placeholder_count,
    count(DISTINCT lower(owner)) AS owner_count,
    coalesce(sum(size), 0)::BIGINT AS size_bytes
FROM lowest LEFT JOIN files ON files.id = lowest.id
GROUP BY component_id
