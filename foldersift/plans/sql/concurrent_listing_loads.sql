-- uses: offered_files, offered_views, offered_grants, offered_edges
WITH offers AS (
    SELECT 'files' AS table_name, id AS file_id, NULL::VARCHAR AS sub_key, name AS detail,
        fetch_id, arrival, 0 AS place
    FROM offered_files ANTI JOIN stored_files USING (id)
    UNION ALL
    SELECT 'user_files', id, user_email, viewed_by_me_time, fetch_id, arrival, 0
    FROM offered_views ANTI JOIN stored_user_files USING (id, user_email)
    UNION ALL
    SELECT 'permissions', file_id, id, role, fetch_id, arrival, place
    FROM offered_grants ANTI JOIN stored_permissions USING (file_id, id)
    UNION ALL
    SELECT 'parents', file_id, parent_id, NULL, fetch_id, arrival, 0
    FROM offered_edges ANTI JOIN stored_parents USING (file_id, parent_id)
),
loads AS (
    SELECT DISTINCT fetch_id, IF(user_ord % 2 = 0, 'even', 'odd') AS stored_by FROM listing_pages
)
SELECT table_name, file_id, sub_key, stored_by,
    count(DISTINCT stored_by) OVER (PARTITION BY table_name, file_id, sub_key) = 2 AS is_contested,
    detail
FROM offers JOIN loads USING (fetch_id)
QUALIFY row_number() OVER (
    PARTITION BY table_name, file_id, sub_key ORDER BY stored_by = 'even', arrival, place
) = 1
