-- uses: synced_edges
SELECT *, 'unchanged' AS action FROM (SELECT * FROM synced_edges INTERSECT SELECT * FROM parents)
UNION ALL SELECT *, 'inserted' FROM (SELECT * FROM synced_edges EXCEPT SELECT * FROM parents)
UNION ALL SELECT *, 'deleted' FROM (SELECT * FROM parents EXCEPT SELECT * FROM synced_edges)
