-- uses: entries
SELECT entry_id, event_time, * EXCLUDE (entry_id, event_time, received_at, time)
FROM entries
WHERE event_time >= TIMESTAMP '2024-03-04' AND event_time < TIMESTAMP '2024-03-25'
