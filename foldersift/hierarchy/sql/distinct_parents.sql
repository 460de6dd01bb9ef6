-- uses: parents
SELECT DISTINCT parent_id FROM parents
