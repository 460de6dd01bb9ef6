-- uses: counted_paths
-- The paths share the numbers between 2^58 and 2^62 evenly, in the order of a depth-first walk.
WITH spaced AS (
    SELECT *,
        row_number() OVER (ORDER BY ids) - 1 AS place,
        ((1::BIGINT << 62) - (1::BIGINT << 58) - 1) // count(*) OVER () AS step
    FROM counted_paths
)
SELECT file_id, id_path, label, path_count,
    (1::BIGINT << 58) + 1 + place * step AS range_start,
    (1::BIGINT << 58) + (place + path_count) * step AS range_end
FROM spaced
