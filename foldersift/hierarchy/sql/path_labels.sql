-- uses: paths
SELECT id AS file_id, path, label FROM paths
