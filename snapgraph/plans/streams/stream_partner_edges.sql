WITH per_upload AS (
    SELECT division, organization, upload_id, sum(weight)::BIGINT AS weight
    FROM all_links WHERE source = 'history' GROUP BY ALL
)
SELECT division, organization, min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id,
    arg_max(weight, upload_id) AS last_weight
FROM per_upload GROUP BY division, organization
