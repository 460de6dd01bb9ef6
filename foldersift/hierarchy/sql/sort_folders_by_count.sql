-- uses: folder_locations
SELECT id, id_path, label, children_count
FROM folder_locations
ORDER BY children_count DESC, id, id_path
