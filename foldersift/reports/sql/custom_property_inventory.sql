-- uses: audiences
SELECT *, file_count / sum(file_count) OVER (PARTITION BY property_key) AS key_share
FROM (
    SELECT property_key,
        CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS property_value,
        count(*) AS file_count,
        count(audience) AS broad_count
    FROM (
        SELECT id, unnest(json_keys(object)) AS property_key, unnest(object -> '$.*') AS value
        FROM (SELECT id, try_cast(properties AS JSON) AS object FROM stored_files)
        WHERE json_type(object) = 'OBJECT'
    )
    LEFT JOIN audiences USING (id)
    GROUP BY ALL
)
