-- uses: offered_grants
WITH snapshots AS (
    SELECT id AS file_id, run_id, max(arrival) AS later,
        lag(run_id) OVER runs AS previous_run, lag(max(arrival)) OVER runs AS earlier
    FROM sightings
    WHERE json_exists(record, '$.permissions')
    GROUP BY id, run_id
    WINDOW runs AS (PARTITION BY id ORDER BY run_id)
    QUALIFY previous_run IS NOT NULL
),
roles AS (
    SELECT arrival, id AS grant_id, first(role ORDER BY place) AS role
    FROM offered_grants
    GROUP BY arrival, id
),
was AS (SELECT * FROM snapshots JOIN roles ON arrival = earlier),
now AS (SELECT * FROM snapshots JOIN roles ON arrival = later)
SELECT file_id, run_id, grant_id, previous_run,
    CASE
        WHEN was.arrival IS NULL THEN 'granted'
        WHEN now.arrival IS NULL THEN 'revoked'
        WHEN was.role IS DISTINCT FROM now.role THEN 'role_changed'
    END AS change,
    was.role AS old_role,
    now.role AS new_role
FROM was FULL JOIN now USING (file_id, run_id, previous_run, grant_id)
WHERE change IS NOT NULL
