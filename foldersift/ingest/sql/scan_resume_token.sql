-- uses: resumed_pages
SELECT * FROM resumed_pages
