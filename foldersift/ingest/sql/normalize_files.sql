-- uses: offered_files
SELECT * EXCLUDE (arrival) FROM offered_files
