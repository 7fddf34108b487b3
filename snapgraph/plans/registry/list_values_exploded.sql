WITH list_cells AS (
    SELECT row_no, id, unnest(tracked) AS cell, generate_subscripts(tracked, 1) AS column_no
    FROM incoming
), named AS (
    SELECT * FROM list_cells JOIN tracked_columns USING (column_no) WHERE column_no <= 7
)
SELECT row_no, column_name, generate_subscripts(cell.items, 1)::INT AS item_no, id,
    unnest(cell.items) AS item
FROM named
UNION ALL SELECT row_no, column_name, 0, id, NULL FROM named WHERE len(cell.items) = 0
