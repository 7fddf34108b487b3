SELECT *, row_number() OVER (ORDER BY division, organization) - 1 AS edge_no,
    1 + 7 * (weight - 1) / greatest(max(weight) OVER () - 1, 1) AS width
FROM pairs
