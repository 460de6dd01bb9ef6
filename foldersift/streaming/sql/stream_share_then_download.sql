-- uses: entries
SELECT opening.entry_id AS share_id, download.entry_id AS download_id, doc_id,
    opening.actor AS shared_by, download.actor AS downloaded_by,
    opening.event_time AS shared_at, download.event_time AS downloaded_at
FROM entries AS opening JOIN entries AS download USING (doc_id)
WHERE opening.event_name = 'change_document_visibility'
    AND opening.visibility IN ('people_with_link', 'public_on_the_web')
    AND download.event_name = 'download'
    AND download.event_time BETWEEN opening.event_time AND opening.event_time + INTERVAL 60 MINUTE
    AND NOT coalesce(lower(opening.actor) = lower(download.actor), false)
