-- uses: grants
SELECT seen.id, user_email,
    CASE
        WHEN count(*) FILTER (covers) = 0 THEN 'no_grant'
        WHEN can_edit AND max(strength) FILTER (covers) < 3 THEN 'excess_edit'
    END AS finding,
    count(*) FILTER (covers) AS covering_count
FROM (
    SELECT stored_user_files.id, user_email, strength,
        (try_cast(capabilities AS JSON) -> '$.canEdit')::VARCHAR = 'true' AS can_edit,
        perm_type IN ('anyone', 'group')
            OR (perm_type = 'user' AND lower(email_address) = lower(user_email))
            OR (perm_type = 'domain' AND contains(user_email, '@')
                AND lower(domain) = lower(string_split(user_email, '@')[-1])) AS covers
    FROM stored_user_files JOIN grants ON file_id = stored_user_files.id
) AS seen
GROUP BY seen.id, user_email, can_edit
HAVING finding IS NOT NULL
