-- uses: paths
SELECT id AS file_id, path, n AS ord, numbers[n] AS db_id
FROM paths, unnest(generate_series(1, len(ids))) AS lengths(n)
