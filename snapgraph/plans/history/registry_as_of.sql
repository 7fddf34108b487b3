SELECT id, upload_id,
    tracked[1].items AS organizations, tracked[2].items AS organization_types,
    tracked[3].items AS programs, tracked[4].items AS partnership_types,
    tracked[5].items AS status, tracked[6].items AS investments,
    tracked[7].items AS science_fields, tracked[8].text AS division, tracked[9].text AS contact,
    modified AS modified_at
FROM upload_records
WHERE upload_id = (SELECT max(upload_id) FROM uploads WHERE uploaded_at <= TIMESTAMP '2025-07-01')
