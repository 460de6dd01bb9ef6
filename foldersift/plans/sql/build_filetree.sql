-- uses: paths
SELECT id AS file_id, id_path, len(ids) AS depth FROM paths
