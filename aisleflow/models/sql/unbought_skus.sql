-- Every sku that a customer hasn't bought, with its buyers in the chain and in the customer's main store.
WITH history AS (FROM {{dated_lines}} WHERE sale_date < '2025-03-24'),
customers AS (
    SELECT customer_id, store_id
    FROM history
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1
)
SELECT customer_id, sku, buyers, neighbours
FROM (SELECT *, unnest((SELECT list(DISTINCT sku) FROM history)) AS sku FROM customers)
JOIN (SELECT sku, count(DISTINCT customer_id) AS buyers FROM history GROUP BY 1) USING (sku)
LEFT JOIN (SELECT store_id, sku, count(DISTINCT customer_id) AS neighbours FROM history GROUP BY 1, 2)
    USING (store_id, sku)
ANTI JOIN history USING (customer_id, sku)
