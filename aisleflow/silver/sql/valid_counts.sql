SELECT latest_snapshot_time, store_id, sku, try_cast(stock_level AS INTEGER) AS stock_level, status, landed_at
FROM {{timed_counts}}
WHERE sku IS NOT NULL AND store_id IS NOT NULL AND latest_snapshot_time IS NOT NULL
    AND stock_level BETWEEN 0 AND 2147483647
