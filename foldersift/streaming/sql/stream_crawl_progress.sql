-- uses: responses
WITH listings AS (
    SELECT run_id, user_ord, count(*) AS fetch_count,
        count(*) FILTER (NOT is_readable) AS bad_count,
        coalesce(list(DISTINCT page_no) FILTER (is_readable), []) AS done
    FROM responses
    GROUP BY run_id, user_ord
),
gaps AS (
    SELECT * EXCLUDE (done), len(done) AS page_count,
        list_filter(generate_series(0, len(done)), lambda n: NOT list_contains(done, n))[1]
            AS next_page_no
    FROM listings
),
tokens AS (
    SELECT run_id, user_ord, page_no + 1 AS next_page_no,
        first(next_token ORDER BY fetch_id) AS restart_token
    FROM responses
    WHERE is_readable AND page_no >= 0
    GROUP BY ALL
)
SELECT *, next_page_no > 0 AND restart_token IS NULL AS is_complete
FROM gaps LEFT JOIN tokens USING (run_id, user_ord, next_page_no)
