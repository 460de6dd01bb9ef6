-- uses: sightings
SELECT id,
    first(name ORDER BY landing) AS name,
    first(mime_type ORDER BY landing) AS mime_type,
    first(modified_time ORDER BY landing) AS modified_time,
    count(DISTINCT user_email) AS view_count,
    len(list_distinct(flatten(list(record ->> '$.permissions[*].id')))) AS grant_count,
    len(list_distinct(flatten(list(record ->> '$.parents[*]')))) AS parent_count
FROM sightings
GROUP BY id
