-- uses: sightings
SELECT arrival, fetch_id, pos, id AS file_id,
    unnest(json_extract_string(record, '$.parents[*]')) AS parent_id
FROM sightings
