-- Each listing page once, parsed.
SELECT *,
    try_cast(body AS JSON) AS response,
    coalesce(json_type(response, '$.files') = 'ARRAY', false) AS is_readable,
    CASE WHEN json_type(response, '$.nextPageToken') = 'VARCHAR'
         THEN nullif(response ->> '$.nextPageToken', '') END AS next_token
FROM (SELECT DISTINCT * FROM listing_pages)
