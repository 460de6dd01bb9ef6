-- uses: loaded_grants, loaded_paths
WITH sizes AS (
    SELECT ids[n] AS id, count(*) AS amount
    FROM loaded_paths, unnest(generate_series(1, len(ids))) AS lengths(n)
    GROUP BY ids[n], ids[1:n]
)
SELECT 'owners' AS report, email_address AS subject, NULL::VARCHAR AS label, count(*) AS amount
FROM loaded_grants
WHERE role = 'owner'
GROUP BY email_address
UNION ALL
SELECT 'folders', id, label, amount
FROM loaded_files JOIN sizes USING (id) JOIN loaded_paths USING (id)
WHERE mime_type = 'application/vnd.google-apps.folder'
UNION ALL
SELECT 'sensitive', file_id, label, NULL
FROM loaded_files JOIN loaded_paths USING (id) JOIN loaded_grants ON file_id = loaded_files.id
WHERE perm_type IN ('anyone', 'domain')
    AND regexp_matches(lower(name), 'secret|pass|credential|creds|login|key')
