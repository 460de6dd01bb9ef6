-- uses: nodes
SELECT id, name, mime_type, is_placeholder FROM nodes WHERE NOT is_placeholder OR name = 'missing'
