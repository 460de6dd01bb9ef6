-- uses: files, descents
SELECT folder.id, folder.name,
    count(*) FILTER (item.is_folder) AS folder_count,
    count(*) FILTER (NOT item.is_folder) AS file_count,
    coalesce(sum(item.size), 0)::BIGINT AS size_bytes,
    coalesce(sum(item.size) FILTER (item.trashed), 0)::BIGINT AS trashed_bytes
FROM files AS folder
LEFT JOIN descents ON above = folder.id AND below != folder.id
LEFT JOIN files AS item ON item.id = below
WHERE folder.is_folder
GROUP BY folder.id, folder.name
