-- uses: nodes
SELECT id, db_id FROM nodes
