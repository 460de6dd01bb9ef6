SELECT email_address, count(*) AS count FROM stored_permissions WHERE role = 'owner' GROUP BY ALL
