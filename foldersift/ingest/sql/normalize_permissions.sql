-- uses: offered_grants
SELECT * EXCLUDE (arrival, landing, place) FROM offered_grants
