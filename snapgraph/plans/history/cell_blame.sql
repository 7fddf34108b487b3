WITH origins AS (
    SELECT id, column_name, max(upload_id) AS upload_id
    FROM (SELECT *, unnest(if(change = 'new', names, changed_columns)) AS column_name FROM steps)
    GROUP BY id, column_name
), newest AS (
    SELECT id, tracked AS cells FROM upload_records WHERE next_upload_id IS NULL
)
SELECT id, column_name, cells[column_no].display AS value, upload_id AS since_upload_id,
    commit_sha[:7] AS short_sha, editor
FROM origins JOIN newest USING (id) JOIN tracked_columns USING (column_name)
JOIN uploads USING (upload_id) JOIN upload_records USING (upload_id, id)
