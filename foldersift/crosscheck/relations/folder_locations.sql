-- uses: paths, files
-- Each path of a folder with the number of paths that equal or extend it.
SELECT paths.*, children_count
FROM paths
JOIN (
    SELECT ids[1:n] AS prefix, count(*) AS children_count
    FROM paths, unnest(generate_series(1, len(ids))) AS lengths(n)
    GROUP BY prefix
) ON prefix = ids
WHERE id IN (SELECT id FROM files WHERE is_folder)
