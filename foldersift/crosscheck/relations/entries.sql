-- uses: instants
-- Each log entry once, with the instant that it names.
SELECT DISTINCT activity_log.*, instant AS event_time
FROM activity_log LEFT JOIN instants ON time = written
