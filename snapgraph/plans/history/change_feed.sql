SELECT upload_id, id, column_name, change, old_cells[column_no].display AS old_value,
    new_cells[column_no].display AS new_value
FROM (SELECT *, unnest(changed_columns) AS column_name FROM steps)
JOIN tracked_columns USING (column_name)
UNION ALL SELECT upload_id, id, 'id', change, NULL, NULL
FROM steps WHERE change IN ('new', 'removed')
