-- uses: paths
SELECT id AS file_id, id_path, n AS ancestor_pos, ids[n] AS ancestor_id,
    array_to_string(ids[1:n], '.') AS ancestor_path, len(ids) - n AS distance
FROM paths, unnest(generate_series(1, len(ids))) AS lengths(n)
