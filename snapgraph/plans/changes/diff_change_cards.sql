SELECT id, any_value(if(collision, old_cells[1].display, 'ID ' || id)) AS label,
    count(*)::INT AS n_changes,
    if(count(*) = 1, '1 field changed', count(*) || ' fields changed') AS caption,
    list({'column_name': column_name, 'old_value': old_cells[column_no].display,
          'new_value': new_cells[column_no].display} ORDER BY column_no) AS changes
FROM (SELECT *, unnest(changed_columns) AS column_name FROM comparison)
JOIN tracked_columns USING (column_name)
GROUP BY id
