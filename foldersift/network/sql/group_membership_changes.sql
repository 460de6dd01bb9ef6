-- uses: grants_in_force
WITH RECURSIVE memberships AS (
    SELECT 'old' AS export, lower(group_email) AS holder, lower(member_email) AS member
    FROM group_members
    UNION
    SELECT 'new', lower(group_email), lower(member_email) FROM later_group_members
),
walk AS (
    SELECT export, holder AS address, member AS person FROM memberships
    UNION
    SELECT walk.export, address, member
    FROM walk JOIN memberships ON memberships.export = walk.export AND holder = person
),
reached AS (
    SELECT export, file_id, person, role, strength, address
    FROM grants_in_force JOIN walk ON perm_type = 'group' AND address = lower(email_address)
    UNION ALL
    SELECT unnest(['old', 'new']), file_id, lower(email_address), role, strength, NULL
    FROM grants_in_force
    WHERE perm_type = 'user'
),
strongest AS (
    SELECT * FROM reached
    WHERE strength > 0 AND person NOT IN (SELECT holder FROM memberships)
    QUALIFY row_number() OVER (
        PARTITION BY export, file_id, person ORDER BY strength DESC, address
    ) = 1
),
changes AS (
    SELECT file_id, person,
        CASE
            WHEN earlier.role IS NULL THEN 'gained'
            WHEN later.role IS NULL THEN 'lost'
            WHEN later.strength > earlier.strength THEN 'raised'
            ELSE 'lowered'
        END AS change,
        earlier.role AS old_role,
        later.role AS new_role,
        IF(change IN ('gained', 'raised'), later.address, earlier.address) AS via_group
    FROM (FROM strongest WHERE export = 'old') AS earlier
    FULL JOIN (FROM strongest WHERE export = 'new') AS later USING (file_id, person)
    WHERE earlier.role IS DISTINCT FROM later.role
)
SELECT *,
    EXISTS (
        FROM grants_in_force AS broad
        WHERE broad.file_id = changes.file_id AND strength > 0 AND (
            perm_type = 'anyone' OR perm_type = 'domain' AND ends_with(person, '@' || lower(domain))
        )
    ) AS is_open
FROM changes
