WITH changes AS (
    SELECT id, column_name, old_cells[column_no].items AS old_items,
        new_cells[column_no].items AS new_items
    FROM (SELECT *, unnest(changed_columns) AS column_name FROM comparison)
    JOIN tracked_columns USING (column_name)
)
SELECT *,
    list_sort(list_distinct([x FOR x IN new_items IF NOT list_contains(old_items, x)])) AS added,
    list_sort(list_distinct([x FOR x IN old_items IF NOT list_contains(new_items, x)])) AS dropped
FROM changes
