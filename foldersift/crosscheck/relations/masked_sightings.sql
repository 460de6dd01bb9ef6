-- uses: records
-- The records that are well-formed in the keys id, name, description and parents.
SELECT * EXCLUDE (reason),
    record ->> '$.id' AS id,
    record ->> '$.name' AS name,
    record ->> '$.description' AS description,
    CASE WHEN json_type(record, '$.parents') = 'ARRAY'
         THEN json_extract_string(record, '$.parents[*]') END AS parents
FROM records
WHERE json_type(record, '$.id') = 'VARCHAR'
    AND coalesce(json_type(record, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(record, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')
    AND len(list_filter(json_type(record, '$.parents[*]'), lambda t: t != 'VARCHAR')) = 0
