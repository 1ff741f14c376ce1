SELECT source_file, transaction_id, customer_id, store_id, sku, qty, unit_price AS price,
    CASE
        WHEN transaction_id IS NULL THEN 'no_transaction'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN sku IS NULL THEN 'no_sku'
        WHEN qty IS NULL OR qty NOT BETWEEN 1 AND 2147483647 THEN 'bad_qty'
        WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price'
    END AS reason
FROM {{sales_lines}}
WHERE reason IS NOT NULL
