WITH kept AS (
    SELECT id, min(row_no) AS kept_row_no, arg_min(tracked, row_no) AS kept_cells
    FROM incoming GROUP BY id
)
SELECT row_no, raw.id AS raw_id,
    CASE WHEN line.id IS NOT NULL THEN 'repeated' WHEN cleaned.id <> '' THEN 'invalid'
         ELSE 'missing' END AS reason,
    kept_row_no,
    [cell.key FOR cell IN tracked] <> [cell.key FOR cell IN kept_cells] AS conflicting
FROM incoming line
JOIN partnerships raw USING (row_no)
JOIN (FROM cleaned_lines WHERE source = 'new') cleaned USING (row_no)
LEFT JOIN kept ON kept.id = line.id
WHERE row_no IS DISTINCT FROM kept_row_no
