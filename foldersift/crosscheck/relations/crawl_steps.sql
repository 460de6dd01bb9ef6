-- uses: responses
-- The tokens that a crawl asks for in turn, from the first page or else from the resume token.
WITH RECURSIVE answers AS (
    SELECT run_id, user_ord, page_token, fetch_id, is_readable, next_token,
        CASE WHEN is_readable THEN json_array_length(response, '$.files') END AS record_count
    FROM responses
    QUALIFY row_number() OVER (
        PARTITION BY run_id, user_ord, page_token ORDER BY is_readable DESC, fetch_id
    ) = 1
),
walk AS (
    SELECT resumed, run_id, user_ord, CASE WHEN resumed THEN nullif(resume_token, '') END AS token,
        []::VARCHAR[] AS followed
    FROM listing_requests, unnest([false, true]) AS starts(resumed)
    UNION ALL
    SELECT resumed, run_id, user_ord, next_token, list_append(followed, token)
    FROM walk JOIN answers USING (run_id, user_ord)
    WHERE page_token IS NOT DISTINCT FROM token AND is_readable AND next_token IS NOT NULL
        AND NOT list_contains(list_append(followed, token), next_token)
)
SELECT walk.*, len(followed) AS step, fetch_id, is_readable, next_token, record_count
FROM walk LEFT JOIN answers
    ON walk.run_id = answers.run_id AND walk.user_ord = answers.user_ord
    AND page_token IS NOT DISTINCT FROM token
