-- uses: sightings
SELECT arrival, fetch_id, pos, id, user_email,
    (record ->> '$.viewedByMe')::BOOLEAN AS viewed_by_me,
    record ->> '$.viewedByMeTime' AS viewed_by_me_time,
    CASE WHEN json_type(record, '$.modifiedByMe') = 'BOOLEAN'
         THEN (record ->> '$.modifiedByMe')::BOOLEAN END AS modified_by_me,
    record ->> '$.modifiedByMeTime' AS modified_by_me_time,
    record ->> '$.sharedWithMeTime' AS shared_with_me_time,
    nullif(json_normalize(record -> '$.sharingUser')::VARCHAR, 'null') AS sharing_user,
    nullif(json_normalize(record -> '$.capabilities')::VARCHAR, 'null') AS capabilities
FROM sightings
