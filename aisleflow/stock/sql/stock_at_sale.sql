SELECT transaction_id, line.sku, line.store_id, sale_timestamp, sales_qty, latest_snapshot_time AS counted_at,
    stock_level, sales_qty > stock_level AS exceeds_stock
FROM {{clean_sales}} AS line
LEFT JOIN {{clean_inventory}} AS shelf
    ON line.store_id = shelf.store_id AND line.sku = shelf.sku AND latest_snapshot_time <= sale_timestamp
QUALIFY row_number() OVER (PARTITION BY transaction_id, line.sku ORDER BY latest_snapshot_time DESC) = 1
