-- The pages at or after each request's resume token.
SELECT DISTINCT fetch_id, run_id, user_ord, page.user_email, page_no, page_token
FROM listing_pages AS page JOIN listing_requests AS request USING (run_id, user_ord)
WHERE coalesce(resume_token, '') = '' OR page_no >= (
    SELECT min(other.page_no)
    FROM listing_pages AS other
    WHERE other.run_id = request.run_id AND other.user_ord = request.user_ord
        AND other.page_token = request.resume_token
)
