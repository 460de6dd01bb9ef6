-- uses: grants, instants
-- The grants that had not lapsed when the catalog was exported.
SELECT grants.*
FROM grants LEFT JOIN instants ON expiration_time = written
WHERE deleted IS NOT TRUE AND (instant IS NULL OR instant > TIMESTAMP '2024-03-01')
