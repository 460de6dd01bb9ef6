-- uses: offered_grants, entries
WITH snapshots AS (
    SELECT id AS file_id, run_id, max(arrival) AS later, max_by(landed_at, arrival) AS span_end,
        lag(run_id) OVER runs AS previous_run, lag(max(arrival)) OVER runs AS earlier
    FROM sightings
    WHERE json_exists(record, '$.permissions')
    GROUP BY id, run_id
    WINDOW runs AS (PARTITION BY id ORDER BY run_id)
    QUALIFY previous_run IS NOT NULL
),
roles AS (
    SELECT arrival, id AS grant_id, first(role ORDER BY place) AS role
    FROM offered_grants
    GROUP BY arrival, id
),
was AS (SELECT * FROM snapshots JOIN roles ON arrival = earlier),
now AS (SELECT * FROM snapshots JOIN roles ON arrival = later),
changes AS (
    SELECT file_id, run_id, grant_id,
        CASE
            WHEN was.arrival IS NULL THEN 'granted'
            WHEN now.arrival IS NULL THEN 'revoked'
            WHEN was.role IS DISTINCT FROM now.role THEN 'role_changed'
        END AS change
    FROM was FULL JOIN now USING (file_id, run_id, grant_id)
    WHERE change IS NOT NULL
),
starts AS (
    SELECT run_id AS previous_run, min(landed_at) AS span_start FROM listing_pages GROUP BY run_id
),
spanned AS (
    SELECT file_id, run_id, entry_id, actor
    FROM snapshots JOIN starts USING (previous_run) JOIN entries ON doc_id = file_id
    WHERE event_name IN ('change_user_access', 'change_document_visibility')
        AND event_time > span_start AND event_time <= span_end
)
SELECT 'unlogged' AS finding, file_id, run_id, grant_id, NULL::BIGINT AS entry_id, change,
    NULL::VARCHAR AS actor
FROM changes ANTI JOIN spanned USING (file_id, run_id)
UNION ALL
SELECT 'unlisted', file_id, min(run_id), NULL, entry_id, NULL, actor
FROM spanned
WHERE entry_id NOT IN (SELECT entry_id FROM spanned JOIN changes USING (file_id, run_id))
GROUP BY file_id, entry_id, actor
