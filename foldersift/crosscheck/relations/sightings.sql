-- uses: records
-- The well-formed records, numbered in arrival order and in landing order.
SELECT * EXCLUDE (reason),
    record ->> '$.id' AS id,
    record ->> '$.name' AS name,
    record ->> '$.mimeType' AS mime_type,
    record ->> '$.modifiedTime' AS modified_time,
    (record ->> '$.trashed')::BOOLEAN AS trashed,
    row_number() OVER (ORDER BY run_id, user_ord, page_no, fetch_id, pos) AS arrival,
    row_number() OVER (ORDER BY landed_at, fetch_id, pos) AS landing
FROM records
WHERE reason IS NULL
