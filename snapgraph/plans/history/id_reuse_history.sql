SELECT b.id, b.upload_id AS return_upload_id, a.upload_id AS last_upload_id,
    (b.upload_no - a.upload_no - 1)::INT AS n_missed,
    if(a.tracked[1].key = b.tracked[1].key, 'restored', 'reused') AS kind,
    a.tracked[1].display AS old_organizations, b.tracked[1].display AS new_organizations
FROM upload_records b ASOF JOIN upload_records a ON a.id = b.id AND b.upload_no > a.upload_no
WHERE n_missed > 0
