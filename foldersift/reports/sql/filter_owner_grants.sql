SELECT * FROM stored_permissions WHERE role = 'owner'
