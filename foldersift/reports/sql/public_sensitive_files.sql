-- uses: files, paths
SELECT files.id, perm_type, domain, web_view_link, created_time, modified_time, owner, label
FROM files JOIN paths USING (id) JOIN stored_permissions ON file_id = files.id
WHERE is_sensitive AND perm_type IN ('anyone', 'domain')
