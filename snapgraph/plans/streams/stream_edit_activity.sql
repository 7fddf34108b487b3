SELECT date_trunc('week', modified)::DATE AS week_start, coalesce(modified_by.text, '') AS editor,
    count(DISTINCT (id, modified)) AS n_edits, max(modified) AS last_edit_at
FROM history_lines WHERE id IS NOT NULL AND modified IS NOT NULL GROUP BY week_start, editor
