WITH leaves AS (
    SELECT a.item AS program, b.item AS investment,
        coalesce(contract_amount_v2 - contract_amount, 0) AS revision,
        contract_amount_v2::DOUBLE / nullif(contract_amount, 0) AS ratio
    FROM incoming, unnest(programs.items) a(item), unnest(investments.items) b(item)
)
SELECT list_count([program, investment])::INT AS depth, program, investment, count(*) AS n_leaves,
    sum(revision) AS value,
    sum(revision)::DOUBLE / (SELECT nullif(sum(revision), 0) FROM leaves) AS share,
    sum(abs(revision) * ratio) / nullif(sum(abs(revision)) FILTER (ratio IS NOT NULL), 0) AS color
FROM leaves GROUP BY ROLLUP (program, investment) HAVING count(*) > 0
