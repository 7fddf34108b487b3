SELECT division, organization, count(DISTINCT id) AS n_partnerships,
    count(DISTINCT row_no) AS n_rows, sum(weight)::BIGINT AS report_weight
FROM links GROUP BY division, organization
