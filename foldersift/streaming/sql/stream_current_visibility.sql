-- uses: entries
SELECT doc_id,
    last(doc_title ORDER BY event_time, entry_id) FILTER (doc_title IS NOT NULL) AS doc_title,
    last(visibility ORDER BY event_time, entry_id) FILTER (visibility IS NOT NULL) AS visibility,
    last(entry_id ORDER BY event_time, entry_id) AS last_entry_id,
    max(event_time) AS last_time
FROM entries
WHERE doc_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY doc_id
