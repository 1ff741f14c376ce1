-- The counts that get a low-stock risk, with what then happened.
SELECT store_id, sku, latest_snapshot_time AS counted_at, stock_level,
    lead(stock_level) OVER (PARTITION BY store_id, sku ORDER BY latest_snapshot_time) < 10 AS went_low
FROM {{clean_inventory}}
QUALIFY went_low NOT NULL AND stock_level >= 10 AND counted_at >= '2025-03-10'
