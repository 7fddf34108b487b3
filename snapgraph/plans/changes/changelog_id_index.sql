WITH mentions AS (
    SELECT doc_id, unnest(new_ids) AS id, 'added' AS how FROM valid_documents
    UNION SELECT doc_id, unnest(removed_ids), 'removed' FROM valid_documents
    UNION SELECT doc_id, unnest(changed_rows).id, 'updated' FROM valid_documents
    UNION SELECT doc_id, unnest(collisions).id, 'collision' FROM valid_documents
    UNION SELECT doc_id, unnest(warnings).id, 'warned' FROM valid_documents
)
SELECT list_name, id, count(DISTINCT doc_id) AS n_documents,
    count(*) FILTER (how = 'added') AS n_added, count(*) FILTER (how = 'removed') AS n_removed,
    count(*) FILTER (how = 'updated') AS n_updated,
    count(*) FILTER (how = 'collision') AS n_collisions,
    first(doc_id ORDER BY created_at, doc_id) AS first_doc_id,
    last(doc_id ORDER BY created_at, doc_id) AS last_doc_id
FROM mentions JOIN valid_documents USING (doc_id) GROUP BY list_name, id
