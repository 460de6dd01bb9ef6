-- uses: offered_grants
WITH latest AS (
    SELECT id AS file_id, max(arrival) AS arrival
    FROM sightings
    WHERE json_exists(record, '$.permissions')
    GROUP BY id
),
now AS (
    SELECT * EXCLUDE (arrival, landing, place, fetch_id, pos)
    FROM offered_grants SEMI JOIN latest USING (arrival)
    QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY place) = 1
    UNION ALL
    SELECT * FROM stored_permissions ANTI JOIN latest USING (file_id)
),
different AS (SELECT * FROM now EXCEPT SELECT * FROM stored_permissions)
SELECT file_id, id, perm_type, email_address, role, action
FROM (
    SELECT *, 'unchanged' AS action
    FROM (SELECT * FROM now INTERSECT SELECT * FROM stored_permissions)
    UNION ALL SELECT *, 'updated' FROM different SEMI JOIN stored_permissions USING (file_id, id)
    UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN stored_permissions USING (file_id, id)
    UNION ALL SELECT *, 'deleted' FROM stored_permissions ANTI JOIN now USING (file_id, id)
)
