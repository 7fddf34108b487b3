SELECT organization, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest(organizations.items) AS organization FROM history_lines)
GROUP BY organization QUALIFY 1000 * mentions >= total_mentions
