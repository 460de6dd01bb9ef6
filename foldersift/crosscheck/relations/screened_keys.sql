-- uses: offered_cells
-- Each offered key, and whether a database refuses its earliest row.
SELECT table_name, file_key, sub_key,
    is_too_wide OR bool_or(is_too_wide AND table_name = 'files') OVER (PARTITION BY file_key)
        AS is_refused
FROM (
    SELECT table_name, file_key, sub_key, bool_or(is_too_wide) AS is_too_wide
    FROM offered_cells
    GROUP BY table_name, file_key, sub_key, arrival, place
    QUALIFY row_number() OVER (
        PARTITION BY table_name, file_key, sub_key ORDER BY arrival, place
    ) = 1
)
