-- uses: files
SELECT CASE grouping(account, mime_type) WHEN 0 THEN 'type' WHEN 1 THEN 'owner' ELSE 'total' END
        AS level,
    account AS owner,
    mime_type,
    count(*) AS file_count,
    coalesce(sum(quota_bytes_used), 0)::BIGINT AS quota_bytes,
    coalesce(sum(quota_bytes_used) FILTER (trashed), 0)::BIGINT AS trashed_bytes,
    count(*) - count(quota_bytes_used) AS unsized_count
FROM (SELECT *, lower(owner) AS account FROM files)
GROUP BY ROLLUP (account, mime_type)
