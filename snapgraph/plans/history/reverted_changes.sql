WITH edits AS (
    SELECT upload_id, id, column_name, old_cells[column_no] AS was, new_cells[column_no] AS became
    FROM (SELECT *, unnest(changed_columns) AS column_name FROM steps)
    JOIN tracked_columns USING (column_name)
)
SELECT b.id, b.column_name, b.upload_id AS revert_upload_id, a.upload_id AS change_upload_id,
    a.became.display AS undone_value, b.became.display AS restored_value
FROM edits b
ASOF JOIN edits a ON a.id = b.id AND a.column_name = b.column_name AND b.upload_id > a.upload_id
WHERE a.was.key = b.became.key AND NOT EXISTS (
    FROM steps gap WHERE gap.id = b.id AND gap.change = 'removed'
        AND gap.upload_id BETWEEN a.upload_id AND b.upload_id)
