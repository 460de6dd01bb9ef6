-- uses: entries
SELECT download.entry_id, download.doc_id, download.actor, download.event_time AS downloaded_at,
    cause.entry_id AS change_id, cause.actor AS changed_by,
    (epoch_us(download.event_time) - epoch_us(cause.event_time)) // 1000000 AS seconds_after
FROM entries AS download
LEFT JOIN (
    SELECT * FROM entries WHERE event_name IN ('change_user_access', 'change_document_visibility')
) AS cause ON cause.doc_id = download.doc_id AND cause.event_time <= download.event_time
WHERE download.event_name = 'download'
    AND download.doc_id IS NOT NULL AND download.event_time IS NOT NULL
    AND (download.actor IS NULL OR NOT ends_with(lower(download.actor), '@corp.example'))
QUALIFY row_number() OVER (
    PARTITION BY download.entry_id ORDER BY cause.event_time DESC, cause.entry_id DESC
) = 1
