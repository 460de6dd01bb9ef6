-- uses: files, entries, grants_in_force, people
WITH users AS (
    SELECT doc_id AS id, lower(actor) AS person FROM entries WHERE actor IS NOT NULL
    UNION SELECT id, lower(user_email) FROM stored_user_files WHERE viewed_by_me
),
keepers AS (
    SELECT id, lower(owner) AS person FROM files
    UNION SELECT file_id, lower(email_address) FROM grants_in_force WHERE perm_type = 'user'
    UNION SELECT file_id, person
          FROM grants_in_force JOIN people ON perm_type = 'group' AND address = lower(email_address)
),
fates AS (
    SELECT id, CASE
        WHEN keepers.id IS NOT NULL THEN 'kept'
        WHEN ends_with(person, '@corp.example') THEN 'inside'
        ELSE 'outside'
    END AS fate
    FROM users LEFT JOIN keepers USING (id, person)
    UNION ALL SELECT doc_id, 'anonymous' FROM entries WHERE actor IS NULL
    UNION ALL SELECT file_id, 'revoke' FROM grants WHERE perm_type IN ('anyone', 'domain')
)
SELECT id,
    count(*) FILTER (fate = 'revoke') AS revoke_count,
    count(*) FILTER (fate = 'kept') AS kept_count,
    count(*) FILTER (fate = 'inside') AS inside_count,
    count(*) FILTER (fate = 'outside') AS outside_count,
    count(*) FILTER (fate = 'anonymous') AS anonymous_count
FROM stored_files JOIN fates USING (id)
GROUP BY id
HAVING revoke_count > 0
