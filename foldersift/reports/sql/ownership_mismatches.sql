WITH listed AS (
    SELECT id, list_sort(list(DISTINCT lower(address ->> '$'))) AS accounts
    FROM (
        SELECT id, unnest(try_cast(owners AS JSON) -> '$[*].emailAddress') AS address
        FROM stored_files
    )
    WHERE json_type(address) = 'VARCHAR'
    GROUP BY id
),
granted AS (
    SELECT file_id AS id, list_sort(list(DISTINCT lower(email_address))) AS accounts
    FROM stored_permissions
    WHERE role = 'owner' AND email_address IS NOT NULL
    GROUP BY file_id
)
SELECT id,
    list_aggregate(listed.accounts, 'string_agg', ',') AS listed_owners,
    list_aggregate(granted.accounts, 'string_agg', ',') AS granted_owners,
    CASE
        WHEN listed.accounts IS NULL THEN 'not_listed'
        WHEN granted.accounts IS NULL THEN 'not_granted'
        ELSE 'different'
    END AS finding
FROM stored_files LEFT JOIN listed USING (id) LEFT JOIN granted USING (id)
WHERE listed.accounts IS DISTINCT FROM granted.accounts
