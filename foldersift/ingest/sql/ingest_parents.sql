-- uses: offered_edges
SELECT DISTINCT file_id, parent_id FROM offered_edges
