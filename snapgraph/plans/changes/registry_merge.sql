SELECT id,
    CASE change WHEN 'new' THEN 'inserted' WHEN 'changed' THEN 'updated'
        WHEN 'removed' THEN 'deleted' ELSE 'kept' END AS action,
    tracked[1].items AS organizations, tracked[2].items AS organization_types,
    tracked[3].items AS programs, tracked[4].items AS partnership_types,
    tracked[5].items AS status, tracked[6].items AS investments,
    tracked[7].items AS science_fields, tracked[8].text AS division, tracked[9].text AS contact
FROM (SELECT *, if(change IN ('new', 'changed'), new_cells, old_cells) AS tracked FROM comparison)
