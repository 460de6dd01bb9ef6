-- uses: rejects
SELECT * FROM rejects
