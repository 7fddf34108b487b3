WITH known AS (
    SELECT regexp_replace(lower(strip_accents(field)), '[^\pL\p{Nd}]', '', 'g') AS spelling,
        min(field) AS suggested_field, arg_min(category, field) AS category
    FROM lookup GROUP BY spelling
)
SELECT field, suggested_field, category, count(*) AS n_mentions, count(DISTINCT row_no) AS n_rows
FROM (FROM field_mentions WHERE source = 'new' AND NOT plain) ANTI JOIN entries USING (field)
JOIN known ON spelling = regexp_replace(lower(strip_accents(field)), '[^\pL\p{Nd}]', '', 'g')
WHERE spelling <> '' GROUP BY ALL
