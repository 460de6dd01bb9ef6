-- uses: offered_views
SELECT * EXCLUDE (arrival, fetch_id, pos)
FROM offered_views
QUALIFY row_number() OVER (PARTITION BY id, user_email ORDER BY arrival) = 1
