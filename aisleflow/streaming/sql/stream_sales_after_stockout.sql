SELECT transaction_id, sku, store_id, sale_timestamp, stockout_at, sales_qty
FROM {{clean_sales}}
JOIN (SELECT DISTINCT store_id, sku, latest_snapshot_time AS stockout_at FROM {{valid_counts}} WHERE stock_level = 0)
    USING (store_id, sku)
WHERE sale_timestamp > stockout_at AND sale_timestamp <= stockout_at + INTERVAL 24 HOUR
