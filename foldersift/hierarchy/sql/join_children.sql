-- uses: paths
SELECT id, id_path, label FROM paths WHERE len(ids) = 2
