-- uses: nodes, parents
SELECT id, name, is_placeholder FROM nodes ANTI JOIN parents ON id = file_id
