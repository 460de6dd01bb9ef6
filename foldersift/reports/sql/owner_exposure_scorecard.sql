-- uses: files, grants
SELECT owner,
    count(*) AS file_count,
    count(*) FILTER (class = 'anyone') AS anyone_count,
    count(*) FILTER (class = 'outside') AS outside_count,
    count(*) FILTER (class = 'domain') AS domain_count,
    count(*) FILTER (class = 'limited') AS limited_count,
    count(*) FILTER (class = 'unknown') AS unknown_count,
    (anyone_count + outside_count) / file_count AS exposed_share,
    rank() OVER (ORDER BY anyone_count + outside_count DESC) AS exposure_rank
FROM (
    SELECT lower(owner) AS owner,
        CASE
            WHEN bool_or(perm_type = 'anyone') THEN 'anyone'
            WHEN bool_or(grant_domain != 'corp.example') THEN 'outside'
            WHEN bool_or(perm_type = 'domain') THEN 'domain'
            WHEN count(file_id) > 0 THEN 'limited'
            ELSE 'unknown'
        END AS class
    FROM files LEFT JOIN grants ON file_id = files.id
    WHERE owner IS NOT NULL
    GROUP BY files.id, files.owner
)
GROUP BY owner
