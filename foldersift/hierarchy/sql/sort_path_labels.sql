-- uses: paths
SELECT id, label FROM paths ORDER BY label NULLS LAST, id
