-- uses: first_grants
SELECT * FROM stored_permissions
UNION ALL
SELECT * FROM first_grants ANTI JOIN stored_permissions USING (file_id, id)
