-- uses: offered_edges, parents
SELECT file_id, parent_id FROM parents
UNION
SELECT file_id, parent_id FROM offered_edges
