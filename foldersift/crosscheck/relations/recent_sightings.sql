-- uses: sightings, instants
-- The sightings of untrashed documents that were modified in 2024 or later.
SELECT sightings.*
FROM sightings JOIN instants ON modified_time = written
WHERE NOT trashed
    AND mime_type != 'application/vnd.google-apps.folder'
    AND instant > TIMESTAMP '2024-01-01'
