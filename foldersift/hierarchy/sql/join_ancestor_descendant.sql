-- uses: paths
SELECT ids[n] AS ancestor_id, array_to_string(numbers[1:n], '.') AS ancestor_path,
    id AS file_id, path
FROM paths, unnest(generate_series(1, len(ids))) AS lengths(n)
