-- uses: crawl_steps
SELECT fetch_id, run_id, user_ord, request.user_email, page_no, page_token
FROM responses JOIN listing_requests AS request USING (run_id, user_ord)
WHERE fetch_id IN (SELECT fetch_id FROM crawl_steps WHERE resumed AND is_readable)
