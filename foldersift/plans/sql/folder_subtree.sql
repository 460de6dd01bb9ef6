-- uses: counted_paths
SELECT file_id, id_path, label, path_count
FROM counted_paths
WHERE list_contains(ids, (SELECT file_id FROM counted_paths ORDER BY -path_count, file_id LIMIT 1))
