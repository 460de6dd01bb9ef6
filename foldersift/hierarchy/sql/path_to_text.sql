-- uses: paths
SELECT id AS file_id, path FROM paths
