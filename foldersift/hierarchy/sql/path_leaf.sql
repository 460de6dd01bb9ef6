-- uses: paths
SELECT id AS file_id, path, db_id FROM paths JOIN nodes USING (id)
