WITH RECURSIVE sharers AS (
    SELECT id, lower(user_email) AS user_email, min(lower(address ->> '$')) AS shared_by
    FROM (
        SELECT *, try_cast(sharing_user AS JSON) -> '$.emailAddress' AS address
        FROM stored_user_files
    )
    WHERE json_type(address) = 'VARCHAR' AND lower(address ->> '$') != lower(user_email)
    GROUP BY id, lower(user_email)
),
walk AS (
    SELECT id, [user_email, shared_by] AS chain FROM sharers
    UNION ALL
    SELECT walk.id, list_append(chain, shared_by)
    FROM walk JOIN sharers ON sharers.id = walk.id AND user_email = chain[-1]
    WHERE NOT list_contains(chain, shared_by)
),
ended AS (
    SELECT walk.id, chain[1] AS user_email, chain[-1] AS origin, len(chain) - 1 AS hops
    FROM walk ANTI JOIN sharers ON sharers.id = walk.id AND sharers.user_email = chain[-1]
)
SELECT * FROM sharers LEFT JOIN ended USING (id, user_email)
