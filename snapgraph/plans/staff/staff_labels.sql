WITH contacts AS (
    SELECT contact.text AS contact, count(*) AS n_rows,
        regexp_replace(split_part(contact.text, '@', 1), '[\pZ\t-\r\x1c-\x1f\x85]+$', '')
            AS full_name
    FROM incoming WHERE contact.text <> '' GROUP BY contact.text
), parts AS (
    SELECT *, regexp_extract(full_name,
        replace('(?s)^([^,]*?)[W]*,[W]*([^W])', 'W', '\pZ\t-\r\x1c-\x1f\x85'),
        ['surname', 'initial']) AS part
    FROM contacts
)
SELECT contact, full_name,
    if(part.surname <> '', part.surname || ', ' || part.initial || '.', full_name) AS label, n_rows,
    count(*) OVER (PARTITION BY label) AS n_sharing
FROM parts
