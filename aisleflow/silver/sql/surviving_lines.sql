SELECT *
FROM {{valid_lines}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, sku
    ORDER BY landed_at, sales_qty, unit_price, sale_timestamp NULLS LAST, store_id NULLS LAST, customer_id,
        payment_method NULLS LAST
) = 1
