WITH RECURSIVE links AS (
    SELECT lower(owning.email_address) AS giver, lower(held.email_address) AS taker,
        count(DISTINCT file_id) AS weight
    FROM stored_permissions AS owning JOIN stored_permissions AS held USING (file_id)
    WHERE owning.role = 'owner' AND giver != taker
    GROUP BY giver, taker
),
shares AS (SELECT giver, taker, weight / sum(weight) OVER (PARTITION BY giver) AS share FROM links),
accounts AS (
    SELECT account, count(*) OVER () AS n
    FROM (SELECT giver AS account FROM links UNION SELECT taker FROM links)
),
ranks AS (
    SELECT 0 AS step, account, n, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, account, n, 0.15 / n + 0.85 * (coalesce(received, 0) + unlinked / n)
    FROM (
        SELECT *, sum(if(account IN (SELECT giver FROM links), 0, score)) OVER () AS unlinked
        FROM ranks
    )
    LEFT JOIN (
        SELECT taker, sum(score * share) AS received
        FROM ranks JOIN shares ON giver = account
        GROUP BY taker
    ) ON taker = account
    WHERE step < 20
)
SELECT account AS email_address, score,
    (SELECT count(*) FROM links WHERE taker = account) AS sharer_count
FROM ranks
WHERE step = 20
