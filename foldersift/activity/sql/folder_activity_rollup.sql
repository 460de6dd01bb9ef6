-- uses: entries, files, nodes, descents
SELECT above AS folder_id, date_trunc('week', event_time)::DATE AS week_start,
    count(*) AS entry_count,
    count(*) FILTER (event_name = 'download') AS download_count,
    count(DISTINCT doc_id) AS doc_count
FROM entries
JOIN (SELECT above, below FROM descents UNION SELECT id, id FROM nodes) ON doc_id = below
WHERE event_time IS NOT NULL
    AND doc_id IN (SELECT id FROM nodes)
    AND above IN (SELECT id FROM files WHERE is_folder)
GROUP BY ALL
