-- uses: files, grants
SELECT grant_domain AS outside_domain,
    count(*) AS grant_count,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT file_id) FILTER (strength >= 3) AS writable_count,
    count(DISTINCT file_id) FILTER (is_sensitive) AS sensitive_count,
    count(DISTINCT lower(owner)) AS owner_count
FROM grants JOIN files ON file_id = files.id
WHERE grant_domain != 'corp.example'
GROUP BY grant_domain
