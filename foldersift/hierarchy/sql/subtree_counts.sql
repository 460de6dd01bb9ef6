-- uses: folder_locations
SELECT id AS file_id, path, children_count FROM folder_locations
