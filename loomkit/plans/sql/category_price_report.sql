-- Per category: distinct product names, those with a price, and their latest prices.
WITH latest AS (
    SELECT name, price FROM price_quotes WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT category, count(*)::BIGINT AS n_products, count(price)::BIGINT AS n_priced,
       min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS mean_price
FROM (SELECT DISTINCT name, category FROM catalog_tags WHERE name IS NOT NULL) LEFT JOIN latest USING (name)
GROUP BY category
