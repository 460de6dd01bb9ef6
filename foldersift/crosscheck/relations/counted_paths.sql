-- uses: paths
-- Every path with the number of paths that equal or extend it.
SELECT id AS file_id, ids, id_path, label, path_count
FROM paths JOIN (
    SELECT ids[:length] AS ids, count(*) AS path_count
    FROM (SELECT ids, unnest(generate_series(1, len(ids))) AS length FROM paths)
    GROUP BY ALL
) USING (ids)
