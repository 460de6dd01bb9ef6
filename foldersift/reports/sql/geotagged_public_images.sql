-- uses: files
SELECT images.id, name, owner,
    try_cast(location ->> '$.latitude' AS DOUBLE) AS latitude,
    try_cast(location ->> '$.longitude' AS DOUBLE) AS longitude,
    coalesce(bool_or(allow_file_discovery), false) AS discoverable
FROM (
    SELECT *, try_cast(image_media_metadata AS JSON) -> '$.location' AS location FROM files
) AS images
JOIN stored_permissions ON file_id = images.id AND perm_type = 'anyone'
WHERE json_type(location, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(location, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
