-- uses: paths
SELECT id, name, mime_type, trashed, web_view_link, label FROM stored_files JOIN paths USING (id)
