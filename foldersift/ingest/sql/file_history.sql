-- uses: sightings
WITH states AS (
    SELECT id, run_id, name, trashed FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY arrival DESC) = 1
),
stretches AS (
    SELECT id, name, trashed, min(run_id) AS from_run, count(*) AS run_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id)
            - row_number() OVER (PARTITION BY id, name, trashed ORDER BY run_id) AS island
        FROM states
    )
    GROUP BY id, name, trashed, island
)
SELECT id, row_number() OVER versions AS version_no, name, trashed, from_run,
    lead(from_run) OVER versions AS until_run, run_count
FROM stretches
WINDOW versions AS (PARTITION BY id ORDER BY from_run)
