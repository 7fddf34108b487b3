SELECT doc_id,
    CASE WHEN diff_json IS NULL THEN 'absent' WHEN new_ids IS NULL THEN 'invalid' ELSE 'ok' END
        AS state,
    len(new_ids) AS n_new, len(removed_ids) AS n_removed, len(changed_rows) AS n_changed,
    ['ID ' || w.id || ': ' || w.message FOR w IN collisions] AS collision_lines,
    ['ID ' || w.id || ': ' || w.message FOR w IN warnings IF w.kind = 'orphan'] AS orphan_lines
FROM (SELECT DISTINCT doc_id, diff_json FROM diff_documents)
LEFT JOIN valid_documents USING (doc_id)
