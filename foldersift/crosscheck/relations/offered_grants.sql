-- uses: sightings
SELECT arrival, landing, place, fetch_id, pos, file_id,
    element ->> '$.id' AS id,
    element ->> '$.type' AS perm_type,
    element ->> '$.emailAddress' AS email_address,
    element ->> '$.domain' AS domain,
    element ->> '$.role' AS role,
    (element ->> '$.deleted')::BOOLEAN AS deleted,
    (element ->> '$.allowFileDiscovery')::BOOLEAN AS allow_file_discovery,
    element ->> '$.displayName' AS display_name,
    element ->> '$.expirationTime' AS expiration_time
FROM (
    SELECT arrival, landing, fetch_id, pos, id AS file_id,
        unnest(json_extract(record, '$.permissions[*]')) AS element,
        unnest(range(json_array_length(record, '$.permissions')::BIGINT)) AS place
    FROM sightings
)
