-- uses: entries, files
SELECT originating_app_id,
    count(*) AS entry_count,
    count(DISTINCT lower(actor)) AS actor_count,
    count(DISTINCT doc_id) AS doc_count,
    count(DISTINCT doc_id) FILTER (is_sensitive) AS sensitive_doc_count,
    coalesce(sum(size) FILTER (event_name = 'download'), 0)::BIGINT AS download_bytes,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM entries LEFT JOIN files ON doc_id = id
WHERE originating_app_id IS NOT NULL
GROUP BY originating_app_id
