SELECT source_file, snapshot_time, store_id, sku, stock_level, status,
    CASE
        WHEN sku IS NULL THEN 'no_sku'
        WHEN store_id IS NULL THEN 'no_store'
        WHEN latest_snapshot_time IS NULL THEN 'bad_time'
        WHEN stock_level IS NULL OR stock_level NOT BETWEEN 0 AND 2147483647 THEN 'bad_level'
    END AS reason
FROM {{timed_counts}}
WHERE reason IS NOT NULL
