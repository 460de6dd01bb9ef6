WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
),
windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER in_order AS last_line,
        [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS passage
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
    WHERE bare != ''
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS is_gone
    FROM (
        SELECT * FROM windows
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
    )
)
SELECT doc_id,
    CASE WHEN count(line) > 0
         THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_gone IS NULL), '')
    END AS text,
    count(is_gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
