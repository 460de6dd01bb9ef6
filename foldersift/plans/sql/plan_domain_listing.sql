-- uses: files, people, responses
WITH addresses AS (
    SELECT lower(owner) AS account FROM files
    UNION SELECT lower(email_address) FROM stored_permissions WHERE perm_type = 'user'
    UNION SELECT lower(user_email) FROM stored_user_files
    UNION SELECT lower(user_email) FROM listing_pages
    UNION SELECT lower(actor) FROM activity_log
    UNION SELECT person FROM people
    EXCEPT SELECT lower(email_address) FROM stored_permissions WHERE perm_type = 'user' AND deleted
),
accounts AS (
    SELECT account,
        (SELECT count(*) FROM files WHERE lower(owner) = account) AS owned_count,
        coalesce(
            (SELECT max(landed_at) FROM responses
             WHERE is_readable AND lower(user_email) = account),
            CASE WHEN account IN (SELECT lower(user_email) FROM stored_user_files)
                 THEN TIMESTAMP '2024-03-01' END
        ) AS last_listed
    FROM addresses
    WHERE ends_with(account, '@corp.example')
)
SELECT account AS user_email,
    row_number() OVER (ORDER BY last_listed NULLS FIRST, owned_count DESC, account) - 1 AS user_ord,
    owned_count, last_listed
FROM accounts
