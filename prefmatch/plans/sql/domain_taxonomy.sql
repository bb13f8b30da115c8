SELECT (row_number() OVER (ORDER BY category_no, place) - 1)::INTEGER AS ordinal,
       category, entry.id AS domain_id, entry.title AS title
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM domain_catalog)
WHERE entry.id IS NOT NULL AND entry.title IS NOT NULL
