-- uses: paths
SELECT row_number() OVER (ORDER BY label NULLS LAST, id) AS line_no, id, label FROM paths
