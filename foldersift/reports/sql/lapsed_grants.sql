-- uses: files, instants
SELECT file_id, stored_permissions.id AS grant_id, email_address, role,
    CASE
        WHEN deleted THEN 'deleted_account'
        WHEN expiration_time IS NOT NULL AND instant IS NULL THEN 'bad_expiry'
        WHEN instant <= TIMESTAMP '2024-03-01' THEN 'expired'
        WHEN instant <= TIMESTAMP '2024-03-31' THEN 'expiring'
    END AS status,
    instant AS expires_at,
    owner
FROM stored_permissions
LEFT JOIN instants ON expiration_time = written
LEFT JOIN files ON file_id = files.id
WHERE status IS NOT NULL
