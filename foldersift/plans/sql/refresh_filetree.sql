-- uses: paths, loaded_paths
SELECT ids[-1] AS file_id, array_to_string(ids, '.') AS id_path,
    CASE
        WHEN was.id IS NULL THEN 'added'
        WHEN now.id IS NULL THEN 'removed'
        WHEN was.label IS DISTINCT FROM now.label THEN 'relabelled'
    END AS change,
    was.label AS old_label,
    now.label AS new_label
FROM paths AS was FULL JOIN loaded_paths AS now USING (ids)
WHERE change IS NOT NULL
