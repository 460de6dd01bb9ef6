-- uses: offered_grants
SELECT file_id, hit.id AS grant_id, perm_type, name, sightings.fetch_id, user_email
FROM (SELECT * FROM offered_grants ANTI JOIN stored_permissions USING (file_id, id)) AS hit
JOIN sightings USING (landing)
WHERE perm_type IN ('anyone', 'domain')
    AND regexp_matches(lower(name), 'secret|pass|credential|creds|login|key')
QUALIFY row_number() OVER (PARTITION BY file_id, hit.id ORDER BY landing, place) = 1
