WITH searches AS (
    SELECT search_id, lower(regexp_replace(search_text,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS wanted
    FROM contact_searches
)
SELECT search_id, contact.text AS contact, count(*) AS n_rows,
    list_sort(list_distinct(list(id))) AS ids,
    list_sort(list_distinct(flatten(list(science_fields.items)))) AS science_fields,
    list_sort(list_distinct(list(division.text))) AS divisions
FROM incoming JOIN searches ON wanted <> '' AND contains(lower(contact.text), wanted)
GROUP BY search_id, contact.text
