-- This holds for numbers and sums of up to 20 digits before the point and 18 after it.
WITH leaves AS (
    SELECT a.item AS division, if(
        regexp_full_match(contract_amount.display,
            '([+-]?\$?|\$[+-])((\d{1,3}(,\d{3})+|\d+)(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?'),
        translate(contract_amount.display, '$,', ''), '0')::DECIMAL(38, 18) AS amount
    FROM keyed_lines, unnest(division.items) a(item) WHERE source = 'new'
)
SELECT list_count([division])::INT AS depth, division, count(*) AS n_leaves, sum(amount) AS value,
    regexp_replace(sum(amount)::VARCHAR, '\.?0*$', '') AS exact_value,
    sum(amount)::DOUBLE / (SELECT nullif(sum(amount), 0) FROM leaves) AS share
FROM leaves GROUP BY ROLLUP (division) HAVING count(*) > 0
