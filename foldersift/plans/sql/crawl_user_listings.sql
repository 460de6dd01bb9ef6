-- uses: crawl_steps
SELECT run_id, user_ord, user_email,
    count(*) FILTER (is_readable) AS page_count,
    coalesce(sum(record_count), 0)::BIGINT AS record_count,
    last(CASE
        WHEN fetch_id IS NULL THEN 'unanswered'
        WHEN NOT is_readable THEN 'failed'
        WHEN next_token IS NULL THEN 'complete'
        ELSE 'loop'
    END ORDER BY step) AS status,
    last(CASE WHEN is_readable THEN next_token ELSE token END ORDER BY step) AS stop_token
FROM listing_requests JOIN crawl_steps USING (run_id, user_ord)
WHERE NOT resumed
GROUP BY run_id, user_ord, user_email
