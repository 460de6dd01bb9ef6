-- uses: files, descents
SELECT id, name, len(content) AS checksum_count,
    min(id) OVER (PARTITION BY content) AS group_id,
    count(*) OVER (PARTITION BY content) AS folder_count
FROM (
    SELECT folder.id, folder.name, list_sort(list(DISTINCT item.md5_checksum)) AS content
    FROM files AS folder JOIN descents ON above = folder.id JOIN files AS item ON item.id = below
    WHERE folder.is_folder AND item.md5_checksum IS NOT NULL
    GROUP BY folder.id, folder.name
)
WHERE len(content) >= 2
QUALIFY folder_count > 1
