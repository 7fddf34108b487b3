WITH direct AS (
    SELECT field, division, count(DISTINCT row_no) AS n FROM staff_mentions GROUP BY ALL
)
SELECT field, division, count(*) AS n_staff, if(count(*) = 1, min(contact), NULL) AS sole_contact,
    coalesce(min(n), 0) AS n_direct_rows
FROM (SELECT DISTINCT field, contact FROM staff_mentions)
JOIN (SELECT DISTINCT contact, division FROM staff_mentions) USING (contact)
LEFT JOIN direct USING (field, division)
GROUP BY field, division
