-- uses: responses
-- Each record on a readable page, with the reason for which it is malformed.
SELECT *,
    CASE
        WHEN coalesce(json_type(record, '$.id'), 'NULL') = 'NULL' THEN 'missing_id'
        WHEN len(list_filter(
            ['id', 'name', 'mimeType', 'description', 'trashedTime', 'webContentLink',
             'webViewLink', 'createdTime', 'modifiedTime', 'driveId', 'folderColorRgb',
             'originalFilename', 'fullFileExtension', 'fileExtension', 'md5Checksum',
             'headRevisionId', 'viewedByMeTime', 'modifiedByMeTime', 'sharedWithMeTime'],
            lambda k: json_type(record, '$.' || k) NOT IN ('NULL', 'VARCHAR')
        )) + len(list_filter(
            ['trashed', 'starred', 'explicitlyTrashed', 'shared', 'viewersCanCopyContent',
             'copyRequiresWriterPermission', 'writersCanShare', 'hasAugmentedPermissions',
             'isAppAuthorized', 'viewedByMe'],
            lambda k: json_type(record, '$.' || k) NOT IN ('NULL', 'BOOLEAN')
        )) > 0 THEN 'wrong_type'
        WHEN json_type(record, '$.permissions') != 'ARRAY' OR len(list_filter(
            json_extract(record, '$.permissions[*]'),
            lambda g: json_type(g, '$.id') IS DISTINCT FROM 'VARCHAR' OR len(list_filter(
                ['type', 'emailAddress', 'domain', 'role', 'displayName', 'expirationTime'],
                lambda k: json_type(g, '$.' || k) NOT IN ('NULL', 'VARCHAR')
            )) + len(list_filter(
                ['deleted', 'allowFileDiscovery'],
                lambda k: json_type(g, '$.' || k) NOT IN ('NULL', 'BOOLEAN')
            )) > 0
        )) > 0 THEN 'bad_permissions'
        WHEN len(list_filter(json_type(record, '$.parents[*]'), lambda t: t != 'VARCHAR')) > 0
            THEN 'bad_parents'
    END AS reason
FROM (
    SELECT fetch_id, run_id, user_ord, user_email, page_no, landed_at,
        unnest(range(json_array_length(response, '$.files')::BIGINT)) AS pos,
        unnest(json_extract(response, '$.files[*]')) AS record
    FROM responses
    WHERE is_readable
)
