-- Matching pairs plus quotes without a tag.
SELECT t.tag_id, q.quote_id, coalesce(t.name, q.name) AS name, t.category, q.price
FROM catalog_tags t RIGHT JOIN price_quotes q ON t.name = q.name
