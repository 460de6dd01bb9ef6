-- uses: parents
SELECT parent_id FROM parents EXCEPT SELECT id FROM stored_files
