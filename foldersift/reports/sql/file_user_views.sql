-- uses: files, instants
SELECT *,
    row_number() OVER (PARTITION BY user_email ORDER BY last_touch DESC NULLS LAST, id)
        AS recency_rank
FROM (
    SELECT id, user_email, name,
        coalesce(lower(owner) = lower(user_email), false) AS is_owner,
        CASE (try_cast(capabilities AS JSON) -> '$.canEdit')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS can_edit,
        greatest(viewed.instant, modified.instant, received.instant) AS last_touch
    FROM stored_user_files
    JOIN files USING (id)
    LEFT JOIN instants AS viewed ON viewed.written = viewed_by_me_time
    LEFT JOIN instants AS modified ON modified.written = modified_by_me_time
    LEFT JOIN instants AS received ON received.written = shared_with_me_time
)
