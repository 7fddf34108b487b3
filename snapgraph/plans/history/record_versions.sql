WITH events AS (
    SELECT id, upload_id, change, new_cells AS tracked,
        lead(upload_id) OVER in_turn AS to_upload_id,
        lead(change) OVER in_turn AS ended_by
    FROM steps WHERE change IS NOT NULL WINDOW in_turn AS (PARTITION BY id ORDER BY upload_id)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY upload_id))::INT AS version_no,
    upload_id AS from_upload_id, to_upload_id, ended_by,
    tracked[1].items AS organizations, tracked[2].items AS organization_types,
    tracked[3].items AS programs, tracked[4].items AS partnership_types,
    tracked[5].items AS status, tracked[6].items AS investments,
    tracked[7].items AS science_fields, tracked[8].text AS division, tracked[9].text AS contact
FROM events WHERE change <> 'removed'
