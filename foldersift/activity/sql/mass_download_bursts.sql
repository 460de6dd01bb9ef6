-- uses: entries
SELECT actor, event_time::DATE AS day, max(recent) AS peak_load,
    first(event_time ORDER BY recent DESC, event_time) AS peak_at,
    count(*) FILTER (recent >= 20) AS flagged_count,
    count(*) AS download_count
FROM (
    SELECT lower(actor) AS actor, event_time, count(*) OVER (
        PARTITION BY lower(actor) ORDER BY epoch_us(event_time)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM entries
    WHERE event_name = 'download' AND actor IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY actor, day
HAVING peak_load >= 20
