WITH changed AS (
    SELECT doc_id, unnest(changed_rows) AS entry,
        generate_subscripts(changed_rows, 1)::INT AS entry_no
    FROM valid_documents
), changes AS (
    SELECT *, unnest(entry.changes) AS change,
        generate_subscripts(entry.changes, 1)::INT AS change_no
    FROM changed
), presented AS (
    SELECT *, list_transform([change.old, change.new], lambda side: CASE
        WHEN json_type(try_cast(side AS JSON)) = 'ARRAY' THEN coalesce(list_aggregate([
            regexp_replace(item, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            FOR item IN from_json(try_cast(side AS JSON), '["VARCHAR"]')], 'string_agg', ', '), '')
        ELSE trim(side, '[]''"') END) AS shown
    FROM changes
)
SELECT doc_id, entry_no, change_no, entry.id AS id,
    coalesce([c.old FOR c IN entry.changes IF c.field = 'Partnership Organization Name'][1],
        'ID ' || entry.id) AS label,
    len(entry.changes)::INT AS n_changes, change.field AS field, shown[1] AS old_value,
    shown[2] AS new_value
FROM presented
