-- uses: offered_views
SELECT * EXCLUDE (arrival) FROM offered_views
