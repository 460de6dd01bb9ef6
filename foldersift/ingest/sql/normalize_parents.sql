-- uses: offered_edges
SELECT * EXCLUDE (arrival) FROM offered_edges
