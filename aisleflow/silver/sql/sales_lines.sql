-- Every item of every basket, and one line of nulls for a basket without items.
SELECT transaction_id, sale_timestamp, store_id, customer_id, item.sku AS sku,
    payload.payment_method AS payment_method,
    try_cast(item.qty AS INTEGER) AS sales_qty,
    try_cast(item.qty AS INTEGER) * item.price AS sales_retail,
    item.price AS unit_price, item.qty AS qty, source_file, landed_at
FROM (SELECT *, unnest(if(len(payload.items) > 0, payload.items, [NULL])) AS item FROM {{timed_baskets}})
