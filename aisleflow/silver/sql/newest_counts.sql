SELECT *
FROM {{valid_counts}}
QUALIFY row_number() OVER (
    PARTITION BY sku, store_id ORDER BY latest_snapshot_time DESC, landed_at DESC, stock_level, status NULLS LAST
) = 1
