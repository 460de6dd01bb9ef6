-- uses: loaded_files, loaded_grants, loaded_edges
WITH views AS (
    SELECT id, user_email FROM stored_user_files UNION SELECT id, user_email FROM sightings
)
SELECT *,
    (SELECT count(*) FROM views WHERE views.id = file.id) AS view_count,
    (SELECT count(*) FROM loaded_grants WHERE file_id = file.id) AS grant_count,
    (SELECT count(*) FROM loaded_edges WHERE file_id = file.id) AS parent_count
FROM loaded_files AS file
