WITH weights AS (
    SELECT division, organization, sum(if(source = 'old', weight, 0))::BIGINT AS old_weight,
        sum(if(source = 'new', weight, 0))::BIGINT AS new_weight
    FROM all_links WHERE source IN ('old', 'new') GROUP BY division, organization
)
SELECT *,
    CASE 0 WHEN old_weight THEN 'new' WHEN new_weight THEN 'removed'
        ELSE 'changed' END AS edge_state,
    CASE 0 WHEN max(old_weight) OVER d THEN 'new' WHEN max(new_weight) OVER d THEN 'removed'
        ELSE 'kept' END AS division_state,
    CASE 0 WHEN max(old_weight) OVER o THEN 'new' WHEN max(new_weight) OVER o THEN 'removed'
        ELSE 'kept' END AS organization_state
FROM weights WINDOW d AS (PARTITION BY division), o AS (PARTITION BY organization)
QUALIFY old_weight <> new_weight
