-- The common table expressions that every DuckDB statement of a named query can use.
-- A cell becomes a struct of its cleaned text, its items, whether it is plain, its display text,
-- and a key that is equal for equal cells.
WITH RECURSIVE
file_tables AS (
    SELECT file_id, list_name, uploaded_at,
        [[if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
          FOR cell IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)]
         FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:[^"\r\n]|"[^"]*")+')
         IF regexp_matches(line, '[^ \t]')] AS rows,
        [trim(regexp_replace(cell, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ')
         FOR cell IN rows[1]] AS header,
        [name FOR name IN header IF name <> ''] AS names
    FROM upload_files
    WHERE lower(file_name) LIKE '%.csv' AND len(regexp_extract_all(csv_text, '"')) % 2 = 0
),
usable_files AS (
    SELECT *, list_contains(header, 'Partnership Organization Name') AS has_organizations,
        row_number() OVER (PARTITION BY list_name ORDER BY uploaded_at, file_id) AS file_no
    FROM file_tables
    WHERE list_contains(header, 'ID') AND len(names) = len(list_distinct(names))
        AND list_max([len(cells) FOR cells IN rows]) = len(header)
),
file_lines AS (
    SELECT file_id AS upload_id, row_no, cells[list_position(header, 'ID')] AS id,
        cells[list_position(header, 'Partnership Organization Name')] AS organizations,
        cells[list_position(header, 'Organization Type')] AS organization_types,
        cells[list_position(header, 'Science and Technology Fields')] AS science_fields,
        cells[list_position(header, 'Division/ Office/ Branch')] AS division,
        cells[list_position(header, 'Main Point of Contact')] AS contact
    FROM (SELECT file_id, header, unnest(rows[2:]) AS cells,
              generate_subscripts(rows[2:], 1) AS row_no
          FROM usable_files)
),
raw_lines AS (
    SELECT 'new' AS source, * FROM partnerships
    UNION ALL BY NAME SELECT 'old' AS source, * FROM partnerships_prev
    UNION ALL BY NAME SELECT DISTINCT 'history' AS source, * FROM partnership_history
    UNION ALL BY NAME SELECT 'file' AS source, * FROM file_lines
    UNION ALL BY NAME SELECT 'taxonomy' AS source, line_no AS row_no, category, field FROM taxonomy
    UNION ALL BY NAME
    SELECT 'draft' AS source, line_no AS row_no, category, field FROM taxonomy_draft
),
cleaned_lines AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no,
        CASE WHEN COLUMNS(* EXCLUDE (source, upload_id, row_no)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN regexp_replace(COLUMNS(* EXCLUDE (source, upload_id, row_no)),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') END AS "\0"
    FROM raw_lines
),
split_lines AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no,
        {'text': COLUMNS(* EXCLUDE (source, upload_id, row_no)),
         'strings': CASE WHEN regexp_full_match(
            coalesce(COLUMNS(* EXCLUDE (source, upload_id, row_no)), ''),
            replace('|\[\s*(S\s*(,\s*S\s*)*)?\]', 'S', '("([^"\\\n]|\\.)*"|''([^''\\\n]|\\.)*'')'))
         THEN regexp_extract_all(
            coalesce(COLUMNS(* EXCLUDE (source, upload_id, row_no)), ''),
            '"([^"\\]|\\.)*"|''([^''\\]|\\.)*''') END} AS "\0"
    FROM cleaned_lines
),
itemized_lines AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no,
        list_transform([COLUMNS(* EXCLUDE (source, upload_id, row_no))], lambda cell: {
            'text': cell.text,
            'plain': cell.strings IS NULL,
            'items': coalesce(list_filter(list_transform(cell.strings, lambda part: regexp_replace(
                ('"' || regexp_replace(replace(part[2:-2], '\\', '\u005c'), '\\?"', '\\"', 'g')
                    || '"')::JSON ->> '$',
                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')),
                lambda item: item <> ''), [cell.text])})[1] AS "\0"
    FROM split_lines
),
keyed_lines AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no,
        list_transform([COLUMNS(* EXCLUDE (source, upload_id, row_no))], lambda cell: struct_insert(
            cell,
            display := coalesce(list_aggregate(cell.items, 'string_agg', ', '), ''),
            key := cell.plain || to_json(list_sort(cell.items))))[1] AS "\0"
    FROM itemized_lines
),
lines AS NOT MATERIALIZED (
    SELECT * REPLACE (
            try_cast(regexp_extract(id.text, '^([+-]?[0-9]{1,18})(\.0+)?$', 1) AS BIGINT) AS id,
            try_cast(regexp_extract(translate(contract_amount.text, '$,', ''),
                '^[0-9]{1,15}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS contract_amount,
            try_cast(regexp_extract(translate(contract_amount_v2.text, '$,', ''),
                '^[0-9]{1,15}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS contract_amount_v2,
            try_strptime(regexp_extract(modified.text, '^\d\d?/\d\d?/\d{4} \d\d?:\d\d$'),
                '%m/%d/%Y %H:%M') AS modified),
        [organizations, organization_types, programs, partnership_types, status, investments,
         science_fields, division, contact] AS tracked
    FROM keyed_lines
),
incoming AS NOT MATERIALIZED (SELECT * FROM lines WHERE source = 'new'),
history_lines AS NOT MATERIALIZED (SELECT * FROM lines WHERE source = 'history'),
tracked_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT ['organizations', 'organization_types', 'programs', 'partnership_types', 'status',
                  'investments', 'science_fields', 'division', 'contact'] AS names)
),

-- The taxonomy and its coverage.
all_entries AS (
    SELECT source, row_no AS line_no, category, field
    FROM cleaned_lines WHERE source IN ('taxonomy', 'draft') AND category <> '' AND field <> ''
),
entries AS (SELECT line_no, category, field FROM all_entries WHERE source = 'taxonomy'),
lookup AS (SELECT field, arg_max(category, line_no) AS category FROM entries GROUP BY field),
field_mentions AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no, id, division.text AS division, contact.text AS contact,
        science_fields.plain AS plain, unnest(science_fields.items) AS field,
        generate_subscripts(science_fields.items, 1) AS place
    FROM lines
),
entry_counts AS (
    SELECT line_no, category, field, count(row_no) AS n_mentions, count(DISTINCT row_no) AS n_rows
    FROM entries LEFT JOIN (FROM field_mentions WHERE source = 'new') USING (field)
    GROUP BY ALL
),

-- The two networks.
all_links AS NOT MATERIALIZED (
    SELECT source, upload_id, row_no, id, division.text AS division,
        unnest(organizations.items) AS organization, organization_types.items AS types,
        greatest(len(organization_types.items), 1) AS weight
    FROM lines WHERE division.text IS NOT NULL
),
links AS (SELECT * FROM all_links WHERE source = 'new'),
pairs AS (SELECT division, organization, sum(weight)::BIGINT AS weight FROM links GROUP BY ALL),
pair_ends AS (
    SELECT 'division' AS node_type, division AS name, organization AS neighbor, weight FROM pairs
    UNION ALL SELECT 'org', organization, division, weight FROM pairs
),
all_staff_mentions AS (
    SELECT * FROM field_mentions
    WHERE source IN ('old', 'new') AND NOT plain AND contact IS NOT NULL AND division IS NOT NULL
),
staff_mentions AS (SELECT * FROM all_staff_mentions WHERE source = 'new'),
shown_categories AS (
    SELECT seen.field, first_row_no, coalesce(lookup.category, 'Uncategorized') AS category
    FROM (SELECT field, min(row_no) AS first_row_no FROM staff_mentions GROUP BY field) seen
    JOIN staff_mentions leader ON leader.row_no = first_row_no AND leader.place = 1
    LEFT JOIN lookup ON lookup.field = leader.field
),
edge_ends AS (
    WITH edges AS (
        SELECT 'division' AS a_type, division AS a, 'org' AS b_type, organization AS b, weight
        FROM pairs
        UNION SELECT 'staff', contact, 'division', division, 1 FROM staff_mentions
        UNION SELECT 'staff', contact, 'field', field, 1 FROM staff_mentions
    )
    SELECT a_type AS node_type, a AS name, b_type AS neighbor_type, b AS neighbor, weight FROM edges
    UNION ALL SELECT b_type, b, a_type, a, weight FROM edges
),
selected_neighborhoods AS (
    WITH near AS (
        FROM edge_ends WHERE (node_type, name) IN (
            ('division', 'Hevsolfov Office'), ('org', 'Hevsolfov Office'),
            ('staff', 'Virberfos, Hirho@AGY'), ('field', 'Silt Mapping'))
    )
    SELECT node_type, name, neighbor_type, neighbor, 1 AS hops, weight FROM near
    UNION ALL SELECT near.node_type, near.name, far.neighbor_type, far.neighbor, 2, count(*)
    FROM near JOIN edge_ends far ON (far.node_type, far.name) = (near.neighbor_type, near.neighbor)
    WHERE far.node_type = 'staff' AND far.neighbor_type <> near.node_type
    GROUP BY near.node_type, near.name, far.neighbor_type, far.neighbor
),

-- The two exports, compared.
export_records AS (
    SELECT source, id, tracked, count(*) OVER (PARTITION BY source, id) AS n_rows
    FROM lines WHERE source IN ('old', 'new') AND id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY source, id)
),
export_sides AS (
    SELECT id, a.tracked AS old_cells, b.tracked AS new_cells,
        coalesce(a.n_rows, 0) AS n_old_rows, coalesce(b.n_rows, 0) AS n_new_rows,
        (SELECT list(column_name ORDER BY column_no) FROM tracked_columns) AS names
    FROM (FROM export_records WHERE source = 'old') a
    FULL JOIN (FROM export_records WHERE source = 'new') b USING (id)
),
comparison AS (
    SELECT *,
        list_filter(names, lambda name, i: old_cells[i].key <> new_cells[i].key) AS changed_columns,
        CASE WHEN old_cells IS NULL THEN 'new' WHEN new_cells IS NULL THEN 'removed'
             WHEN len(changed_columns) > 0 THEN 'changed' END AS change,
        list_contains(changed_columns, 'organizations') AS collision
    FROM export_sides
),
differences AS (
    SELECT id, change, changed_columns,
        CASE WHEN change = 'removed' THEN 'orphan' WHEN collision THEN 'collision' END AS warning
    FROM comparison WHERE change IS NOT NULL
),

-- Every uploaded file, gated against the one before it in its list.
file_records AS (
    SELECT file_id, list_name, file_no, id,
        if(has_organizations, organizations.key, NULL) AS identity
    FROM lines JOIN usable_files ON file_id = upload_id WHERE source = 'file' AND id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id, id)
),
file_collisions AS (
    SELECT b.file_id, id, a.identity AS old_identity, b.identity AS new_identity
    FROM file_records a JOIN file_records b USING (list_name, id)
    WHERE b.file_no = a.file_no + 1 AND a.identity <> b.identity
),
published_files AS (FROM usable_files ANTI JOIN file_collisions USING (file_id)),
live_files AS (
    SELECT list_name, arg_max(file_id, file_no) AS file_id FROM published_files GROUP BY list_name
),

-- Every upload, compared with its predecessor.
calendar AS (
    SELECT *, row_number() OVER by_id AS upload_no, lead(upload_id) OVER by_id AS next_upload_id
    FROM uploads WINDOW by_id AS (ORDER BY upload_id)
),
upload_records AS (
    SELECT upload_id, upload_no, next_upload_id, id, tracked, modified, modified_by.text AS editor
    FROM history_lines JOIN calendar USING (upload_id) WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY upload_id, id)
),
upload_sides AS (
    SELECT coalesce(b.upload_id, a.next_upload_id) AS upload_id, coalesce(a.id, b.id) AS id,
        a.tracked AS old_cells, b.tracked AS new_cells,
        (SELECT list(column_name ORDER BY column_no) FROM tracked_columns) AS names
    FROM (FROM upload_records WHERE next_upload_id IS NOT NULL) a
    FULL JOIN upload_records b ON a.id = b.id AND a.next_upload_id = b.upload_id
),
steps AS (
    SELECT *,
        list_filter(names, lambda name, i: old_cells[i].key <> new_cells[i].key) AS changed_columns,
        CASE WHEN old_cells IS NULL THEN 'new' WHEN new_cells IS NULL THEN 'removed'
             WHEN len(changed_columns) > 0 THEN 'changed' END AS change,
        list_contains(changed_columns, 'organizations') AS collision
    FROM upload_sides
),

-- The diff documents that are JSON objects.
document_bodies AS (
    SELECT DISTINCT doc_id, list_name, commit_sha, created_at,
        from_json(try_cast(diff_json AS JSON), '{
            "new_ids": ["BIGINT"], "removed_ids": ["BIGINT"],
            "changed_rows": [{"id": "BIGINT",
                "changes": [{"field": "VARCHAR", "old": "VARCHAR", "new": "VARCHAR"}]}],
            "warnings": [{"kind": "VARCHAR", "id": "BIGINT", "message": "VARCHAR"}]}') AS body
    FROM diff_documents WHERE json_type(try_cast(diff_json AS JSON)) = 'OBJECT'
),
valid_documents AS (
    SELECT doc_id, list_name, commit_sha, created_at,
        coalesce(body.new_ids, []) AS new_ids, coalesce(body.removed_ids, []) AS removed_ids,
        coalesce(body.changed_rows, []) AS changed_rows, coalesce(body.warnings, []) AS warnings,
        list_filter(warnings, lambda w: w.kind = 'collision') AS collisions
    FROM document_bodies
),
issues AS (
    SELECT *, list_filter(['data-update',
        if(len(new_ids) > 0, 'new-partnerships', NULL),
        if(len(removed_ids) > 0, 'removed-partnerships', NULL),
        if(len(changed_rows) > 0, 'updated-partnerships', NULL),
        if(len(collisions) > 0, 'needs-review', NULL)], lambda name: name IS NOT NULL) AS labels
    FROM valid_documents
    WHERE len(new_ids) + len(removed_ids) + len(changed_rows) + len(warnings) > 0
)
