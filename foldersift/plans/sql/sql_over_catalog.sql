-- uses: paths
WITH below AS (SELECT ids[1] AS top_id, id FROM paths)
SELECT top.id AS top_id, label AS top_label,
    (SELECT count(*) FROM below WHERE below.top_id = top.id) AS path_count,
    (SELECT count(DISTINCT id) FROM below WHERE below.top_id = top.id) AS node_count,
    (
        SELECT count(DISTINCT user_email)
        FROM below JOIN stored_user_files USING (id)
        WHERE below.top_id = top.id
    ) AS user_count,
    (
        SELECT count(DISTINCT file_id)
        FROM below JOIN stored_permissions ON file_id = below.id
        WHERE below.top_id = top.id AND perm_type = 'anyone'
    ) AS public_count
FROM paths AS top
WHERE len(ids) = 1
