-- uses: paths
SELECT ids[1] AS top_id, label, count(DISTINCT id) AS file_count, count(*) AS path_count,
    min(id) AS first_id
FROM paths
WHERE label IS NOT NULL
GROUP BY top_id, label
HAVING file_count > 1
