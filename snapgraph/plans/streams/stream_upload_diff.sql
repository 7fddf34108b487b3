SELECT upload_id, id, change, changed_columns, collision FROM steps WHERE change IS NOT NULL
