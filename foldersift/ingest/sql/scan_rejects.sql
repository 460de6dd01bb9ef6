-- uses: rejects
SELECT run_id, reason, count(*) AS reject_count FROM rejects GROUP BY ALL
