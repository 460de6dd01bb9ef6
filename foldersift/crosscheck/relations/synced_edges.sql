-- uses: offered_edges, parents
-- The edges after each sighted file has got the parents of the last run that showed any.
WITH latest AS (
    SELECT id AS file_id, arrival
    FROM sightings
    WHERE json_type(record, '$.parents') = 'ARRAY'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY id)
)
SELECT file_id, parent_id FROM offered_edges SEMI JOIN latest USING (arrival)
UNION
SELECT * FROM parents ANTI JOIN latest USING (file_id)
