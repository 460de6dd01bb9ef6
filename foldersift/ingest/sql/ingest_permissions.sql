-- uses: first_grants
SELECT * FROM first_grants
