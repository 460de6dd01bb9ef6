-- uses: files, audiences
SELECT kept.id, kept.name, kept.owner, count(*) AS public_count, min(leaked.id) AS public_id
FROM files AS kept JOIN files AS leaked USING (md5_checksum, size)
WHERE size > 0
    AND leaked.id IN (SELECT id FROM audiences WHERE audience = 'anyone')
    AND kept.id IN (SELECT file_id FROM stored_permissions EXCEPT SELECT id FROM audiences)
GROUP BY ALL
