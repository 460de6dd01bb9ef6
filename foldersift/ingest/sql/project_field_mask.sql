-- uses: masked_sightings
SELECT fetch_id, pos, id, name, description, NULL::VARCHAR AS mime_type,
    NULL::BIGINT AS grant_count, len(parents) AS parent_count
FROM masked_sightings
