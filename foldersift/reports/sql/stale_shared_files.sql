-- uses: files, audiences, instants
SELECT id, name, owner, audience, max(instant) AS last_used
FROM files
JOIN audiences USING (id)
JOIN (
    SELECT id, modified_time AS written FROM stored_files
    UNION ALL SELECT id, viewed_by_me_time FROM stored_user_files
    UNION ALL SELECT doc_id, time FROM activity_log
) USING (id)
LEFT JOIN instants USING (written)
WHERE NOT is_folder AND trashed IS NOT TRUE
GROUP BY id, name, owner, audience
HAVING last_used IS NULL OR last_used < TIMESTAMP '2023-04-01'
