SELECT blocked.file_id, collision.id, blocked.list_name, sequel.file_id AS published_file_id,
    (sequel.uploaded_at::DATE - blocked.uploaded_at::DATE)::INT AS n_days,
    CASE WHEN sequel.file_id IS NULL THEN 'pending'
         WHEN published.id IS NULL THEN 'removed'
         WHEN NOT sequel.has_organizations THEN 'unknown'
         WHEN published.identity = old_identity THEN 'restored'
         WHEN published.identity = new_identity THEN 'let_through'
         ELSE 'changed_again' END AS outcome
FROM file_collisions collision
JOIN usable_files blocked ON blocked.file_id = collision.file_id
ASOF LEFT JOIN published_files sequel
    ON sequel.list_name = blocked.list_name AND blocked.file_no < sequel.file_no
LEFT JOIN file_records published
    ON published.file_id = sequel.file_id AND published.id = collision.id
