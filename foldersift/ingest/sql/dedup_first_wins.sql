-- uses: sightings
SELECT id, user_email, fetch_id, pos
FROM sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1
