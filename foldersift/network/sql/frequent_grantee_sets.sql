WITH grantees AS (
    SELECT DISTINCT file_id, lower(email_address) AS account
    FROM stored_permissions
    WHERE perm_type = 'user' AND role IN ('reader', 'commenter', 'writer') AND deleted IS NOT TRUE
),
pairs AS (
    SELECT file_id, one.account AS member_1, two.account AS member_2
    FROM grantees AS one JOIN grantees AS two USING (file_id)
    WHERE one.account < two.account
    QUALIFY count(*) OVER (PARTITION BY one.account, two.account) >= 10
)
SELECT member_1, member_2, NULL::VARCHAR AS member_3, count(*) AS file_count FROM pairs GROUP BY ALL
UNION ALL
SELECT member_1, member_2, account, count(*)
FROM pairs JOIN grantees USING (file_id)
WHERE member_2 < account
GROUP BY ALL
HAVING count(*) >= 10
