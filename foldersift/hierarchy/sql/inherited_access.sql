-- uses: grants, descents
WITH live AS (SELECT * FROM grants WHERE deleted IS NOT TRUE AND strength > 0),
given AS (
    SELECT file_id, id AS grant_id, role, strength, file_id AS source_id, 0::BIGINT AS distance
    FROM live
    UNION ALL
    SELECT below, id, if(role = 'owner', 'writer', role), if(role = 'owner', 3, strength),
        above, distance
    FROM live JOIN descents ON above = file_id AND below != file_id
)
SELECT file_id, grant_id, role, source_id, distance
FROM given
WHERE file_id IN (SELECT id FROM stored_files)
QUALIFY row_number() OVER (
    PARTITION BY file_id, grant_id ORDER BY strength DESC, distance, source_id
) = 1
