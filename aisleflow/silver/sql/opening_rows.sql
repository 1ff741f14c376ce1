SELECT timezone('UTC', latest_snapshot_time) AS latest_snapshot_time, store_id, sku, stock_level, status,
    job_run_id AS _job_run_id
FROM opening_stock
