-- uses: folder_locations
SELECT name, id, labelled.label AS file_path, web_view_link, owner, counted.children_count,
    created_time, modified_time
FROM files JOIN folder_locations AS counted USING (id) JOIN paths AS labelled USING (id)
