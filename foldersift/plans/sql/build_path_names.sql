-- uses: paths
SELECT id, label FROM paths
