-- The stored grants with their domain and the strength of their role.
SELECT *,
    nullif(lower(CASE
        WHEN perm_type IN ('user', 'group') THEN regexp_extract(email_address, '@([^@]*)$', 1)
        WHEN perm_type = 'domain' THEN domain
    END), '') AS grant_domain,
    coalesce(
        list_position(
            ['reader', 'commenter', 'writer', 'fileOrganizer', 'organizer', 'owner'], role
        ),
        0
    ) AS strength
FROM stored_permissions
