-- uses: entries
WITH switches AS (
    SELECT *, visibility IN ('people_with_link', 'public_on_the_web') AS is_public
    FROM entries
    WHERE event_name = 'change_document_visibility'
        AND visibility IS NOT NULL AND doc_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY is_public != lag(is_public, 1, false) OVER (
        PARTITION BY doc_id ORDER BY event_time, entry_id
    )
),
spans AS (
    SELECT entry_id, doc_id, actor AS opened_by, event_time AS opened_at,
        lead(event_time) OVER (PARTITION BY doc_id ORDER BY event_time, entry_id) AS closed_at
    FROM switches
    QUALIFY is_public
)
SELECT *, (
    SELECT count(*)
    FROM entries
    WHERE event_name = 'download' AND entries.doc_id = spans.doc_id
        AND event_time >= opened_at AND (closed_at IS NULL OR event_time < closed_at)
) AS download_count
FROM spans
