SELECT * EXCLUDE (qty, source_file)
FROM {{sales_lines}}
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND sku IS NOT NULL AND sales_qty > 0 AND unit_price >= 0
