-- uses: sightings, resumed_pages
SELECT fetch_id, pos, run_id, user_email, page_no, id AS file_id, name
FROM sightings SEMI JOIN resumed_pages USING (fetch_id)
