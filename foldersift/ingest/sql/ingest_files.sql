-- uses: offered_files
SELECT * EXCLUDE (arrival, fetch_id, pos)
FROM offered_files
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
