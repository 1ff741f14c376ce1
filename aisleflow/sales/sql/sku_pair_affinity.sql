WITH members AS (SELECT transaction_id, sku, count(*) OVER (PARTITION BY sku) AS baskets FROM {{clean_sales}})
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT transaction_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 5
