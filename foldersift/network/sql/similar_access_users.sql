WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY account) AS file_count
    FROM (
        SELECT DISTINCT file_id, lower(email_address) AS account
        FROM stored_permissions
        WHERE perm_type = 'user'
    )
)
SELECT a.account AS user_a, b.account AS user_b, count(*) AS shared_count,
    count(*) / (a.file_count + b.file_count - count(*)) AS similarity
FROM holdings AS a JOIN holdings AS b USING (file_id)
WHERE a.account < b.account
GROUP BY a.account, b.account, a.file_count, b.file_count
HAVING similarity >= 0.5
