-- The stored files with their owner and what their type and name say.
SELECT *,
    CASE WHEN json_type(try_cast(owners AS JSON), '$[0].emailAddress') = 'VARCHAR'
         THEN try_cast(owners AS JSON) ->> '$[0].emailAddress' END AS owner,
    coalesce(mime_type = 'application/vnd.google-apps.folder', false) AS is_folder,
    coalesce(regexp_matches(lower(name), 'secret|pass|credential|creds|login|key'), false)
        AS is_sensitive
FROM stored_files
