SELECT * FROM stored_permissions WHERE perm_type IN ('anyone', 'domain')
