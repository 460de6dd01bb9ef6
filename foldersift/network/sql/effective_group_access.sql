-- uses: grants_in_force, people
WITH reached AS (
    SELECT file_id, id, role, strength, perm_type AS kind, 0::BIGINT AS hops,
        CASE
            WHEN perm_type = 'user' THEN lower(email_address)
            WHEN perm_type = 'domain' THEN lower(domain)
            WHEN perm_type = 'anyone' THEN 'anyone'
            WHEN perm_type = 'group' AND lower(email_address) NOT IN (SELECT address FROM people)
                THEN lower(email_address)
        END AS principal
    FROM grants_in_force
    UNION ALL
    SELECT file_id, id, role, strength, 'user', hops, person
    FROM grants_in_force JOIN people ON perm_type = 'group' AND address = lower(email_address)
)
SELECT file_id, kind, principal, role, id AS grant_id, hops,
    count(*) OVER (PARTITION BY file_id, kind, principal) AS grant_count
FROM reached
WHERE principal IS NOT NULL AND strength > 0
QUALIFY row_number() OVER (
    PARTITION BY file_id, kind, principal ORDER BY strength DESC, hops, id
) = 1
