-- uses: paths
SELECT 'nodes' AS table_name, count(*) AS row_count FROM nodes
UNION ALL SELECT 'filetree', count(*) FROM paths
UNION ALL SELECT 'path_names', count(*) FROM paths
