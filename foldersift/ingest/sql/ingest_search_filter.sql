-- uses: recent_sightings
SELECT id,
    first(name ORDER BY arrival) AS name,
    first(modified_time ORDER BY arrival) AS modified_time,
    count(DISTINCT user_email) AS view_count,
    len(list_distinct(flatten(list(record ->> '$.permissions[*].id')))) AS grant_count,
    len(list_distinct(flatten(list(record ->> '$.parents[*]')))) AS parent_count
FROM recent_sightings
GROUP BY id
