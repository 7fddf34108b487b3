WITH leaves AS (
    SELECT a.item AS division, b.item AS status, coalesce(contract_amount, 0) AS amount,
        contract_amount_v2 AS revised
    FROM incoming, unnest(division.items) a(item), unnest(status.items) b(item)
)
SELECT list_count([division, status])::INT AS depth, division, status, count(*) AS n_leaves,
    sum(amount) AS value,
    sum(amount)::DOUBLE / (SELECT nullif(sum(amount), 0) FROM leaves) AS share,
    sum(amount::DOUBLE * revised) / nullif(sum(amount) FILTER (revised IS NOT NULL), 0) AS color
FROM leaves GROUP BY ROLLUP (division, status) HAVING count(*) > 0
