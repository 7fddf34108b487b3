SELECT column_name, text, count(*) AS n_cells
FROM (SELECT contract_amount, contract_amount_v2 FROM cleaned_lines WHERE source = 'new')
UNPIVOT (text FOR column_name IN (contract_amount, contract_amount_v2))
WHERE text <> '' AND NOT regexp_full_match(translate(text, '$,', ''), '[0-9]{1,15}(\.[0-9]{1,2})?')
GROUP BY column_name, text
