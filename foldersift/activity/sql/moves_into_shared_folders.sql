-- uses: entries, audiences
SELECT entry_id, doc_id, actor, destination_folder_id, event_time AS moved_at, audience,
    coalesce(regexp_matches(lower(doc_title), 'secret|pass|credential|creds|login|key'), false)
        AS is_sensitive
FROM entries JOIN audiences ON destination_folder_id = id
WHERE event_name = 'move' AND visibility IN ('private', 'shared_internally')
