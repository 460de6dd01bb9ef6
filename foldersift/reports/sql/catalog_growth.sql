-- uses: instants
SELECT *,
    (sum(file_count) OVER so_far)::BIGINT AS total_files,
    (sum(size_bytes) OVER so_far)::BIGINT AS total_bytes
FROM (
    SELECT mime_type, date_trunc('month', instant)::DATE AS month_start, count(*) AS file_count,
        coalesce(sum(size), 0)::BIGINT AS size_bytes
    FROM stored_files JOIN instants ON created_time = written
    WHERE instant IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY mime_type ORDER BY month_start)
