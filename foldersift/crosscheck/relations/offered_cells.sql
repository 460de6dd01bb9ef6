-- uses: offered_files, offered_views, offered_grants, offered_edges
-- Each non-null value on offer for a column with a width. `row_no` tells the rows apart.
SELECT *,
    length(cell) > CASE column_name WHEN 'perm_type' THEN 6 WHEN 'role' THEN 13 ELSE 255 END
        AS is_too_wide
FROM (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no, * FROM (
            SELECT 'files' AS table_name, arrival, id AS file_key, NULL::VARCHAR AS sub_key,
                0 AS place, id, mime_type, trashed_time, web_content_link, web_view_link,
                created_time, modified_time, drive_id, folder_color_rgb, full_file_extension,
                file_extension, md5_checksum, head_revision_id
            FROM offered_files
            UNION ALL BY NAME
            SELECT 'user_files' AS table_name, arrival, id AS file_key, user_email AS sub_key,
                0 AS place, id, user_email, viewed_by_me_time, modified_by_me_time,
                shared_with_me_time
            FROM offered_views
            UNION ALL BY NAME
            SELECT 'permissions' AS table_name, arrival, file_id AS file_key, id AS sub_key, place,
                file_id, id, perm_type, email_address, domain, role, display_name, expiration_time
            FROM offered_grants
            UNION ALL BY NAME
            SELECT 'parents' AS table_name, arrival, file_id AS file_key, parent_id AS sub_key,
                0 AS place, file_id, parent_id
            FROM offered_edges
        )
    )
    ON COLUMNS(* EXCLUDE (row_no, table_name, arrival, place, file_key, sub_key))
    INTO NAME column_name VALUE cell
)
