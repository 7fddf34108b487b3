WITH list_cells AS (
    SELECT unnest(tracked) AS cell, generate_subscripts(tracked, 1) AS column_no FROM incoming
)
SELECT column_name, count(cell) AS n_rows,
    count(*) FILTER (len(cell.items) = 0) AS n_empty,
    count(*) FILTER (len(cell.items) > 0 AND NOT cell.plain) AS n_list,
    count(*) FILTER (cell.plain AND cell.text[1] = '[') AS n_broken,
    count(*) FILTER (cell.plain AND cell.text[1] <> '[') AS n_plain,
    coalesce(sum(len(cell.items)), 0)::BIGINT AS n_items,
    len(list_distinct(flatten(list(cell.items)))) AS n_distinct,
    coalesce(max(len(cell.items)), 0) AS max_items,
    n_items + n_empty AS n_exploded
FROM tracked_columns LEFT JOIN list_cells USING (column_no)
WHERE column_no <= 7 GROUP BY column_name
