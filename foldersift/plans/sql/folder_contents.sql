-- uses: counted_paths, files
SELECT folder_id, file_id, id_path,
    (len(ids) - list_position(ids, folder_id))::BIGINT AS levels_below
FROM (SELECT *, unnest(ids) AS folder_id FROM counted_paths)
WHERE folder_id IN (SELECT id FROM files WHERE is_folder)
