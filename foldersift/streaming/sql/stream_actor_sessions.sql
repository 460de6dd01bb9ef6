-- uses: entries
WITH marked AS (
    SELECT lower(actor) AS actor, event_time, event_name, coalesce(
        event_time - lag(event_time) OVER (PARTITION BY lower(actor) ORDER BY event_time)
            > INTERVAL 30 MINUTE,
        true
    ) AS is_start
    FROM entries
    WHERE actor IS NOT NULL AND event_time IS NOT NULL
)
SELECT actor, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS entry_count,
    count(*) FILTER (event_name = 'download') AS download_count,
    count(*) FILTER (event_name IN ('change_user_access', 'change_document_visibility'))
        AS share_count
FROM (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY actor ORDER BY event_time) AS session_no
    FROM marked
)
GROUP BY actor, session_no
