-- uses: nodes, files, parents
SELECT id, name, count(*) AS child_count, count(DISTINCT account) AS owner_count,
    first(account ORDER BY account IS NULL, owned DESC, account) AS contact
FROM (
    SELECT nodes.id, nodes.name, lower(owner) AS account,
        count(*) OVER (PARTITION BY nodes.id, lower(owner)) AS owned
    FROM nodes
    JOIN parents ON parent_id = nodes.id
    LEFT JOIN files ON file_id = files.id
    WHERE is_placeholder
)
GROUP BY id, name
