-- uses: entries, sightings
SELECT doc_id, last_seen, count(*) AS change_count, max(event_time) AS last_change
FROM (
    SELECT *, coalesce(
        (SELECT max(landed_at) FROM sightings WHERE id = doc_id),
        (SELECT TIMESTAMP '2024-03-01' FROM stored_files WHERE id = doc_id)
    ) AS last_seen
    FROM entries
    WHERE doc_id IS NOT NULL AND event_time IS NOT NULL AND event_name IN (
        'edit', 'upload', 'rename', 'move', 'trash', 'change_user_access',
        'change_document_visibility'
    )
)
WHERE last_seen IS NULL OR event_time > last_seen
GROUP BY doc_id, last_seen
