-- uses: sightings
-- The files table after the pages have been added to the stored one.
SELECT id, name, mime_type, false AS is_new FROM stored_files
UNION ALL
SELECT id, name, mime_type, true FROM sightings ANTI JOIN stored_files USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
