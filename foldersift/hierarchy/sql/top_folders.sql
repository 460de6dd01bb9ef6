-- uses: folder_locations
SELECT row_number() OVER (ORDER BY children_count DESC, id, id_path) AS place,
    id, id_path, label, children_count
FROM folder_locations
QUALIFY place <= 100
