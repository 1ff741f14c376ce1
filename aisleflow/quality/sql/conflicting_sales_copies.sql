SELECT transaction_id, sku, count(*) AS copies,
    count(DISTINCT (sale_timestamp, store_id, customer_id, payment_method, sales_qty, unit_price)) AS versions,
    count(DISTINCT landed_at) AS deliveries, min(sales_qty) AS min_qty, max(sales_qty) AS max_qty,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM {{valid_lines}}
GROUP BY 1, 2
HAVING versions > 1
