-- uses: instants
WITH contents AS (
    SELECT drive_id, count(*) AS file_count, coalesce(sum(size), 0)::BIGINT AS size_bytes,
        max(instant) AS last_modified
    FROM stored_files LEFT JOIN instants ON modified_time = written
    GROUP BY drive_id
),
members AS (
    SELECT drive_id,
        count(DISTINCT lower(email_address)) AS member_count,
        count(DISTINCT lower(email_address)) FILTER (role = 'organizer') AS organizer_count,
        count(DISTINCT file_id) FILTER (perm_type = 'anyone') AS public_count
    FROM stored_files
    LEFT JOIN stored_permissions ON file_id = stored_files.id AND deleted IS NOT TRUE
    GROUP BY drive_id
)
SELECT * EXCLUDE (last_modified), last_modified FROM contents JOIN members USING (drive_id)
