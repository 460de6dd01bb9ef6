-- uses: files, audiences, descents
SELECT item.id, item.name, audience, folder.id AS folder_id, folder.name AS folder_name, distance
FROM files AS item
JOIN audiences USING (id)
JOIN descents ON below = item.id
JOIN files AS folder ON above = folder.id
WHERE folder.is_folder AND folder.is_sensitive AND NOT item.is_folder
QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY distance, folder.id) = 1
