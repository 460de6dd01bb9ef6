-- uses: offered_grants
SELECT * EXCLUDE (arrival, landing, place, fetch_id, pos)
FROM offered_grants
QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY arrival, place) = 1
