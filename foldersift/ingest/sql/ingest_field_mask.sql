-- uses: masked_sightings
SELECT id,
    first(name ORDER BY run_id, user_ord, page_no, fetch_id, pos) AS name,
    first(description ORDER BY run_id, user_ord, page_no, fetch_id, pos) AS description,
    NULL::VARCHAR AS mime_type,
    count(DISTINCT user_email) AS view_count,
    0::BIGINT AS grant_count,
    len(list_distinct(flatten(list(coalesce(parents, []))))) AS parent_count
FROM masked_sightings
GROUP BY id
