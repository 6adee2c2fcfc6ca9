-- Per name, sorted categories and sorted prices (NULLs first), empty when a side lacks the name.
WITH names AS (SELECT name FROM catalog_tags UNION SELECT name FROM price_quotes),
t AS (SELECT name, list(category ORDER BY category NULLS FIRST) AS categories FROM catalog_tags GROUP BY name),
q AS (SELECT name, list(price ORDER BY price NULLS FIRST) AS prices FROM price_quotes GROUP BY name)
SELECT n.name, coalesce(t.categories, []::VARCHAR[]) AS categories, coalesce(q.prices, []::INTEGER[]) AS prices
FROM names n
LEFT JOIN t ON t.name IS NOT DISTINCT FROM n.name
LEFT JOIN q ON q.name IS NOT DISTINCT FROM n.name
