-- uses: sightings
SELECT arrival, fetch_id, pos, id, name, mime_type,
    record ->> '$.description' AS description,
    trashed,
    (record ->> '$.starred')::BOOLEAN AS starred,
    (record ->> '$.explicitlyTrashed')::BOOLEAN AS explicitly_trashed,
    nullif(json_normalize(record -> '$.trashingUser')::VARCHAR, 'null') AS trashing_user,
    record ->> '$.trashedTime' AS trashed_time,
    nullif(json_normalize(record -> '$.properties')::VARCHAR, 'null') AS properties,
    record ->> '$.webContentLink' AS web_content_link,
    record ->> '$.webViewLink' AS web_view_link,
    CASE WHEN regexp_full_match((record -> '$.version')::VARCHAR, '-?\d+|"\d+"')
         THEN try_cast(record ->> '$.version' AS INTEGER) END AS version,
    record ->> '$.createdTime' AS created_time,
    modified_time,
    nullif(json_normalize(record -> '$.owners')::VARCHAR, 'null') AS owners,
    record ->> '$.driveId' AS drive_id,
    nullif(json_normalize(record -> '$.lastModifyingUser')::VARCHAR, 'null') AS last_modifying_user,
    (record ->> '$.shared')::BOOLEAN AS shared,
    (record ->> '$.viewersCanCopyContent')::BOOLEAN AS viewers_can_copy_content,
    (record ->> '$.copyRequiresWriterPermission')::BOOLEAN AS copy_requires_writer_permission,
    (record ->> '$.writersCanShare')::BOOLEAN AS writers_can_share,
    (record ->> '$.hasAugmentedPermissions')::BOOLEAN AS has_augmented_permissions,
    record ->> '$.folderColorRgb' AS folder_color_rgb,
    record ->> '$.originalFilename' AS original_filename,
    record ->> '$.fullFileExtension' AS full_file_extension,
    record ->> '$.fileExtension' AS file_extension,
    record ->> '$.md5Checksum' AS md5_checksum,
    CASE WHEN regexp_full_match((record -> '$.size')::VARCHAR, '-?\d+|"\d+"')
         THEN try_cast(record ->> '$.size' AS BIGINT) END AS size,
    CASE WHEN regexp_full_match((record -> '$.quotaBytesUsed')::VARCHAR, '-?\d+|"\d+"')
         THEN try_cast(record ->> '$.quotaBytesUsed' AS BIGINT) END AS quota_bytes_used,
    record ->> '$.headRevisionId' AS head_revision_id,
    nullif(json_normalize(record -> '$.imageMediaMetadata')::VARCHAR, 'null')
        AS image_media_metadata,
    nullif(json_normalize(record -> '$.videoMediaMetadata')::VARCHAR, 'null')
        AS video_media_metadata,
    (record ->> '$.isAppAuthorized')::BOOLEAN AS is_app_authorized
FROM sightings
