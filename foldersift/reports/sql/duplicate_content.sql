-- uses: files, instants
SELECT md5_checksum, size, count(*) AS file_count, count(DISTINCT lower(owner)) AS owner_count,
    size * (count(*) - 1) AS wasted_bytes, first(id ORDER BY instant NULLS LAST, id) AS keep_id
FROM files LEFT JOIN instants ON created_time = written
WHERE md5_checksum IS NOT NULL AND size > 0 AND trashed IS NOT TRUE
GROUP BY md5_checksum, size
HAVING file_count > 1
