-- uses: files, parents
WITH owned AS (
    SELECT id, lower(owner) AS owner FROM files WHERE trashed IS NOT TRUE AND owner IS NOT NULL
),
uses AS (
    SELECT owner, id, lower(user_email) AS viewer
    FROM owned JOIN stored_user_files USING (id)
    WHERE viewed_by_me AND viewer != owner
),
stranded AS (
    SELECT any_value(parent.owner) AS owner
    FROM owned AS child
    JOIN parents ON file_id = child.id
    LEFT JOIN owned AS parent ON parent.id = parent_id AND parent.owner != child.owner
    GROUP BY child.id
    HAVING count(DISTINCT parent.owner) = 1 AND count(parent.owner) = count(*)
)
SELECT *,
    (SELECT count(DISTINCT id) FROM uses WHERE uses.owner = leaver.owner) AS used_file_count,
    (SELECT count(DISTINCT viewer) FROM uses WHERE uses.owner = leaver.owner) AS user_count,
    (SELECT count(*) FROM stranded WHERE stranded.owner = leaver.owner) AS stranded_count
FROM (SELECT owner, count(*) AS file_count FROM owned GROUP BY owner) AS leaver
