-- uses: crawl_steps, offered_grants, offered_edges
WITH answers AS (
    SELECT run_id, user_ord, user_email, fetch_id, step
    FROM crawl_steps JOIN listing_requests USING (run_id, user_ord)
    WHERE resumed AND is_readable
),
offered AS (
    SELECT fetch_id, 'file' AS kind, id AS file_id, '' AS sub_key FROM sightings
    UNION ALL SELECT fetch_id, 'view', id, answers.user_email
              FROM sightings JOIN answers USING (fetch_id)
    UNION ALL SELECT fetch_id, 'grant', file_id, id FROM offered_grants
    UNION ALL SELECT fetch_id, 'edge', file_id, parent_id FROM offered_edges
),
known AS (
    SELECT 'file' AS kind, id AS file_id, '' AS sub_key FROM stored_files
    UNION ALL SELECT 'view', id, user_email FROM stored_user_files
    UNION ALL SELECT 'grant', file_id, id FROM stored_permissions
    UNION ALL SELECT 'edge', file_id, parent_id FROM stored_parents
),
events AS (
    SELECT run_id, user_ord, kind
    FROM offered JOIN answers USING (fetch_id) ANTI JOIN known USING (kind, file_id, sub_key)
    QUALIFY row_number() OVER (PARTITION BY kind, file_id, sub_key ORDER BY run_id, user_ord) = 1
    UNION ALL SELECT run_id, user_ord, 'page' FROM answers
    UNION ALL SELECT run_id, user_ord, 'restart' FROM answers WHERE step >= 2
)
SELECT run_id, user_ord, user_email,
    count(*) FILTER (kind = 'page') AS page_count,
    count(*) FILTER (kind = 'restart') AS restart_count,
    count(*) FILTER (kind = 'file') AS new_files,
    count(*) FILTER (kind = 'view') AS new_views,
    count(*) FILTER (kind = 'grant') AS new_grants,
    count(*) FILTER (kind = 'edge') AS new_edges
FROM listing_requests LEFT JOIN events USING (run_id, user_ord)
GROUP BY ALL
