SELECT id, min(upload_id) OVER (PARTITION BY id) AS first_upload_id, upload_id AS last_upload_id,
    row_no, organizations.items AS organizations, status.items AS status,
    science_fields.items AS science_fields, division.text AS division, contact.text AS contact
FROM history_lines WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY upload_id DESC, row_no) = 1
