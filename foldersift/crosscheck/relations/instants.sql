-- The UTC instant of every valid time that is written in the catalog or in the log.
SELECT written, try_cast(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
FROM (
    SELECT unnest([created_time, modified_time]) AS written FROM stored_files
    UNION SELECT unnest([viewed_by_me_time, modified_by_me_time, shared_with_me_time])
          FROM stored_user_files
    UNION SELECT expiration_time FROM stored_permissions
    UNION SELECT time FROM activity_log
    UNION SELECT unnest(json_extract_string(try_cast(body AS JSON), '$.files[*].modifiedTime'))
          FROM listing_pages
)
WHERE NOT starts_with(written, '0000') AND regexp_full_match(
    written,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
)
