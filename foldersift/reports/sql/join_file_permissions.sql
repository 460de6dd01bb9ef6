SELECT file_id AS id, name, stored_permissions.id AS grant_id,
    perm_type, email_address, domain, role
FROM stored_files JOIN stored_permissions ON file_id = stored_files.id
