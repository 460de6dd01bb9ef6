-- uses: paths
WITH keywords AS (
    SELECT unnest(['passw', 'key', 'api key', 'token', 'payroll', 'pwd', 'wörter', 'iban'])
        AS keyword
),
found AS (SELECT keyword, id FROM keywords JOIN stored_files ON contains(lower(name), keyword)),
report AS (
    SELECT paths.id, ids[1] AS top
    FROM paths JOIN stored_permissions ON file_id = paths.id
    WHERE perm_type IN ('anyone', 'domain')
),
facts AS (
    SELECT id, 'file' AS fact FROM stored_files
    UNION ALL SELECT id, 'only' FROM found GROUP BY id HAVING count(*) = 1
    UNION ALL SELECT file_id, last(is_sensitive ORDER BY reviewed_at, is_sensitive)::VARCHAR
              FROM file_reviews WHERE is_sensitive IS NOT NULL GROUP BY file_id
    UNION ALL SELECT id, 'report' FROM report
    UNION ALL SELECT id, 'rooted' FROM report
              WHERE top LIKE '0%' AND top NOT IN (SELECT id FROM stored_files)
)
SELECT keyword,
    count(*) FILTER (fact = 'file') AS file_count,
    count(*) FILTER (fact = 'only') AS only_count,
    count(*) FILTER (fact = 'true') AS confirmed_count,
    count(*) FILTER (fact = 'false') AS cleared_count,
    count(*) FILTER (fact = 'report') AS report_count,
    count(*) FILTER (fact = 'rooted') AS rooted_count
FROM keywords LEFT JOIN found USING (keyword) LEFT JOIN facts USING (id)
GROUP BY keyword
