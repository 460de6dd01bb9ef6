-- uses: entries
SELECT * EXCLUDE (received_at, event_time)
FROM entries
WHERE event_time >= TIMESTAMP '2024-03-04' AND event_time < TIMESTAMP '2024-03-25'
