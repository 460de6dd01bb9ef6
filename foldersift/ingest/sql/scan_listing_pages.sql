-- uses: sightings
SELECT run_id, user_ord, page_no, fetch_id, pos, user_email, id, name, mime_type FROM sightings
