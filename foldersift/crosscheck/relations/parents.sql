-- Each stored edge once.
SELECT DISTINCT * FROM stored_parents
