-- uses: records
WITH objects AS (
    SELECT run_id, record, count(*) OVER (PARTITION BY run_id) AS run_size
    FROM records
    WHERE json_type(record) = 'OBJECT'
),
members AS (
    SELECT run_id, run_size, unnest(json_keys(record)) AS json_key,
        unnest(json_type(record, '$.*')) AS kind
    FROM objects
),
counts AS (
    SELECT run_id, json_key,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS record_count,
        count(*) / max(run_size) AS share
    FROM members
    GROUP BY ALL
)
SELECT *, min(run_id) OVER (PARTITION BY json_key, json_type) AS first_run FROM counts
