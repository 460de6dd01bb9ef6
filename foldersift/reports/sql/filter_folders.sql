-- uses: files
SELECT id, name, mime_type, trashed, web_view_link FROM files WHERE is_folder
