-- uses: loaded_grants
SELECT * FROM loaded_grants
