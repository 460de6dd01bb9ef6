-- uses: files
SELECT id, owner FROM files
