-- uses: synced_edges, instants
WITH RECURSIVE winners AS (
    SELECT id, record
    FROM (
        SELECT id, modified_time, arrival, record FROM sightings
        UNION ALL
        SELECT id, modified_time, 0, '{}'::JSON FROM stored_files
    )
    LEFT JOIN instants ON modified_time = written
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant DESC NULLS LAST, arrival DESC) = 1
),
named AS (
    SELECT id, if(json_exists(record, '$.name'), record ->> '$.name', name) AS name
    FROM winners LEFT JOIN stored_files USING (id)
    UNION
    SELECT parent_id, CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END
    FROM synced_edges ANTI JOIN winners ON parent_id = id
),
walk AS (
    SELECT id, [id] AS ids, [name] AS names FROM named ANTI JOIN synced_edges ON id = file_id
    UNION ALL
    SELECT child.id, list_append(ids, child.id), list_append(names, child.name)
    FROM walk
    JOIN synced_edges ON parent_id = walk.id
    JOIN named AS child ON child.id = file_id
    WHERE NOT list_contains(ids, child.id)
),
sizes AS (
    SELECT ids[:depth] AS ids, count(*) AS path_count
    FROM (SELECT ids, unnest(range(1, len(ids) + 1)) AS depth FROM walk)
    GROUP BY 1
)
SELECT id AS file_id, array_to_string(ids, '.') AS id_path,
    list_aggregate(names, 'string_agg', ' > ') AS label,
    path_count
FROM walk JOIN sizes USING (ids)
