-- uses: entries
SELECT date_trunc('hour', event_time) AS hour_start, event_name,
    count(*) AS entry_count,
    count(*) FILTER (visibility IN ('people_with_link', 'public_on_the_web')) AS public_count,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_count
FROM entries
WHERE event_time IS NOT NULL
GROUP BY ALL
