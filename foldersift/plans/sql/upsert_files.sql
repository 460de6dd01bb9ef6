-- uses: sightings, instants
WITH winners AS (
    SELECT id, record
    FROM (
        SELECT id, modified_time, arrival, record FROM sightings
        UNION ALL
        SELECT id, modified_time, 0, '{}'::JSON FROM stored_files
    )
    LEFT JOIN instants ON modified_time = written
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant DESC NULLS LAST, arrival DESC) = 1
),
merged AS (
    SELECT id, db_id, (name, trashed, md5_checksum, modified_time) AS was, {
        name: if(json_exists(record, '$.name'), record ->> '$.name', name),
        trashed: if(json_exists(record, '$.trashed'), (record ->> '$.trashed')::BOOLEAN, trashed),
        md5_checksum:
            if(json_exists(record, '$.md5Checksum'), record ->> '$.md5Checksum', md5_checksum),
        modified_time:
            if(json_exists(record, '$.modifiedTime'), record ->> '$.modifiedTime', modified_time)
    } AS now
    FROM winners LEFT JOIN stored_files USING (id)
)
SELECT id, now.*,
    CASE
        WHEN db_id IS NULL THEN 'inserted'
        WHEN was IS DISTINCT FROM now THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
