-- uses: loaded_files, loaded_edges
SELECT id, 'stored' AS origin, db_id FROM stored_files
UNION ALL
SELECT id, origin,
    (SELECT coalesce(max(db_id), 0) FROM stored_files)
        + row_number() OVER (ORDER BY arrival NULLS LAST, origin DESC, id)
FROM (
    SELECT id, 'listed' AS origin, min(arrival) AS arrival
    FROM sightings ANTI JOIN stored_files USING (id)
    GROUP BY id
    UNION
    SELECT parent_id, CASE WHEN parent_id LIKE '0A%Uk9PVA' THEN 'root' ELSE 'missing' END, NULL
    FROM loaded_edges ANTI JOIN loaded_files ON parent_id = id
)
