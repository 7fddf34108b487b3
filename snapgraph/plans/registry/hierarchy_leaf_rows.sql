SELECT row_no, id, a.item AS division, b.item AS partnership_type, c.item AS investment
FROM incoming, unnest(division.items) a(item), unnest(partnership_types.items) b(item),
    unnest(investments.items) c(item)
